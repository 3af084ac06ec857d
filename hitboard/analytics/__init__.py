"""The daily report and related analyses, implemented as DataFrame transformations."""
