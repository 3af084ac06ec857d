"""Test document generators and helpers. All text is synthetic, including low-quality text and credentials."""

import random
import re
import string

from tests.support import create_df

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "key",
    "value",
    "chunk",
    "node",
    "kept",
    "score",
    "length",
    "ids",
    "path",
    "count",
    "words",
    "odd.name",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One",
    "É",
    "é",
    "no break or\x1cother\x85space",
    "nul\x00 and \U0001f600, 'tis what's 12.5% of it.\r\n\r\n  <|endoftext|>  ",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouä"]


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, adding columns that collide with internal column names."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return create_df(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
        f"doc_id bigint, text string, {extra_schema}",
    )


def edge_case_rows(text):
    """Return the edge-case texts as rows, plus ``text`` in a duplicate row, with a null ID and with a conflicting ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS, start=9000),
        (9100, text),
        (9100, text),
        (None, text),
        (None, "x y"),
        (9100, "z"),
    ]


def generate_prose(seed, num_words):
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word.title() if i % 9 == 0 else word + "." * (i % 9 == 8)
        for i, word in enumerate(words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = "".join(rng.choices(_SYLLABLES, k=3))
    return " ".join(words)


def generate_low_quality_text(seed, num_words):
    """Generate typical web crawl noise: navigation menus, all caps, symbol-heavy text or repeated words."""
    words = generate_prose(seed, num_words).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:1] * num_words),
    )
    return variants[seed % len(variants)]


def random_token(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def ascii_lower(text):
    return (text or "").translate(_TO_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_connected_components(num_nodes, has_edge):
    """Label each node with the smallest node in its connected component by comparing all pairs."""
    labels = list(range(num_nodes))
    for dst in range(num_nodes):
        for src in range(dst):
            if labels[src] != labels[dst] and has_edge(src, dst):
                low, high = sorted((labels[src], labels[dst]))
                labels = [low if label == high else label for label in labels]
    return labels
