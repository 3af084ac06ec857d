"""Access log line patterns, and parsers for the optional trailing referrer and user agent fields.

host - alice [19/Feb/2024:12:36:38 -0500] "GET /a/b.html HTTP/1.1" 200 512 "referrer" "agent"
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract

from hitboard.functions.text import ascii_lower

# Patterns matched at the start of a valid line, its timestamp and its bytes field. A URL may contain
# spaces and quotes, and only the listed protocols are parsed separately from it.
LINE_PATTERN = (
    r"(?<visitor>\S+) (?<identity>\S+) (?<user>\S+) \[(?<time>[\w:/]+)\s(?<zone>[+-]\d{4})\] "
    r'"(?<method>GET|HEAD|POST)\s(?<url>(?s:.+?))\s?(?:HTTP/[01|]\.[0-2])?" (?<status>\d{3}) (?<bytes>\S+)'
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
SHORT_MONTHS = tuple(name[:3] for name in MONTHS)
TIME_PATTERN = (
    r"(?<day>\d{1,6})/(?<month>(?i:"
    + "|".join(SHORT_MONTHS + MONTHS)
    + r"))/(?<year>\d{1,4})"
    r":(?<hour>\d{1,6}):(?<minute>\d{1,6}):(?<second>\d{1,6})"
)
BYTES_PATTERN = r"^[+-]?\d+\z"
RESERVED_VISITOR = "Empty"

# Fast path for well-formed lines: ten space-separated tokens, a fixed-width timestamp that needs no
# rollover, and a byte count that can't overflow. The only capture group is the URL.
FAST_PATH_LINE_PATTERN = (
    rf"^(?!{RESERVED_VISITOR} )[!-~]+ [!-~]+ [!-~]+ \["
    r"(?!00|3[01]/Feb|31/(?:Apr|Jun|Sep|Nov)|29/Feb/\d\d(?!0[48]|[2468][048]|[13579][26]))"
    r"(?:[0-2]\d|3[01])/(?:"
    + "|".join(SHORT_MONTHS)
    + r")/\d{4}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d{4}\] "
    r'"(?:GET|HEAD|POST) ([#-\ud7ff]+) HTTP/1\.[01]" \d{3} (?:-|\d{1,18})(?: |\z)'
)

# Nearly every browser and crawler identifies as Mozilla, followed by compatibility tokens. The first
# matching rule gives the actual product: a self-declared bot, a browser named in the last token,
# the product before a trailing Safari token, plain Safari, or the first token as a fallback.
AGENT_RULES = (
    r"^Mozilla/.*compatible; ?([^\s/;)]+)",
    r"^Mozilla/.*(?:Safari|Gecko)/\S+ (?:.* )?([A-Za-z]+)/[\d.]+$",
    r"^Mozilla/.* (Chrome|CriOS|FxiOS|EdgiOS|HeadlessChrome|Firefox)/",
    r"^Mozilla/.* (Safari|Trident)/",
    r"^([^/ ]+)",
)


def referrer_host(trailing_fields: Column) -> Column:
    """Extract the lowercased host of the HTTP(S) referrer after the bytes field; empty if there is none."""
    return ascii_lower(regexp_extract(trailing_fields, r'^ "https?://([^/:?#" ]+)', 1))


def referring_page(trailing_fields: Column) -> Column:
    """Extract the HTTP(S) referrer without its query string or fragment; empty if there is none.

    Servers don't escape quotes in the referrer, so it ends at the quote before the user agent or
    at the end of the line.
    """
    return regexp_extract(trailing_fields, r'(?s)^ "(https?://.+?)(?:[?#]|" "|"?\z)', 1)


def extract_user_agent(trailing_fields: Column) -> Column:
    """Extract the raw user agent string after the referrer; empty if there is none."""
    return regexp_extract(trailing_fields, r'(?s)^ ".*?" "([^"]*)', 1)


def user_agent_product(user_agent: Column) -> Column:
    """Extract the browser or bot name from a user agent, without its version; null if there is none."""
    return coalesce(
        *(nullif(regexp_extract(user_agent, rule, 1), lit("")) for rule in AGENT_RULES)
    )
