"""Synthetic labelled findings to bootstrap the secret scanner until a team has labelled its own.

Findings are generated from templates: random values in public credential formats, and look-alikes
that cause false positives, each in its typical context. None is a real credential.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    create_map,
    explode,
    initcap,
    inline,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from hitboard.llm.secret_scan import (
    CODE_WORDS,
    CONTEXT_CHARACTERS,
    SecretModel,
    common_words,
    train_secret_model,
)

# In a template, ``<kind min max>`` expands to between min and max random characters or words of that kind.
_ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "digit": string.digits,
    "base32": string.ascii_uppercase + "234567",
    "base36": string.ascii_lowercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "typed": string.ascii_letters + string.digits + "!#$%&*?",
}
_VENDOR_VALUES = (
    "AKIA<base32 16 16>",
    "ghp_<base62 36 36>",
    "glpat-<base62 20 20>",
    "xoxb-<digit 11 13>-<digit 11 13>-<base62 24 24>",
    "sk_live_<base62 24 40>",
    "sk-<base62 32 48>",
    "AIza<base62 35 35>",
    "eyJ<base62 17 40>.eyJ<base62 30 120>.<base62 43 43>",
    "-----BEGIN PRIVATE KEY-----\n<base64 64 400>\n-----END PRIVATE KEY-----",
)
_UUID = "<hex 8 8>-<hex 4 4>-<hex 4 4>-<hex 4 4>-<hex 12 12>"
_DIGESTS = ("<hex 32 32>", "<hex 40 40>", "<hex 64 64>", "<HEX 32 64>", _UUID)
_RANDOM_VALUES = (*_DIGESTS, "<base62 16 64>", "<base64 40 86>", "<base36 20 40>")
_PASSWORDS = (
    "<typed 8 20>",
    "<base62 8 16>",
    "<Word 1 2><digit 2 4>!",
    "<word 1 1><digit 1 4>",
)
_PASSPHRASES = (
    "<prose 3 7>",
    "<prose 3 5>",
    "<Word 1 1> <prose 2 4> <digit 1 4>!",
    "<typed 2 6>,<typed 4 12>",
)
_MESSAGES = ("Enter your <prose 1 3>", "your <prose 1 2> here", "{{ <word 1 2> }}")
_NAMES = (
    "<word 1 1><Word 2 4>",
    "<Word 3 5><digit 1 2>",
    "<word 2 2>_<word 1 2>_v<digit 1 2>",
    "<word 1 2>/<word 1 1>/<Word 1 2><digit 1 4>",
    "<word 1 2>-<word 1 2>-<digit 4 4>q<digit 1 1>",
    "<digit 4 4>-<digit 2 2>-<digit 2 2>T<digit 6 6>Z",
)
_PLACEHOLDERS = (
    "your_<word 1 2>_here",
    "YOUR_API_KEY",
    "${<word 1 3>}",
    "xxxxxxxxxxxxxxxxxxxx",
    "********",
    "changeme",
    "[SECRET]",
    "os.environ[",
    "<word 1 1>.<word 1 1><Word 1 2>()",
    "<word 1 1>.<word 1 1>_<word 1 1>",
    "<word 1 2>",
    "AKIA<base32 9 9>EXAMPLE",
    "ghp_xxxxxxxxxxxxxxxxxxxxxxxx",
)

# In context templates, the tilde is the placeholder for the value.
_CREDENTIAL_CONTEXTS = (
    'api_key = "~"',
    'token = "~"',
    "secret: ~\n",
    '"access_token": "~",',
    "export <word 1 1>_SECRET=~\n",
    "client_secret='~'",
    "Authorization: Bearer ~\n",
    "the key is ~",
    "?apikey=~&",
)
_PASSWORD_CONTEXTS = (
    'password = "~"',
    "password: ~\n",
    "DB_PASSWD=~\n",
    '"pwd": "~"',
    "postgres://<word 1 1>:~@db",
)
_PASSPHRASE_CONTEXTS = (
    'password = "~"',
    "DB_PASSWD='~'\n",
    '"pwd": "~"',
    "secret: '~'\n",
)
_LABEL_CONTEXTS = ('key = "~"', '"sort_key": "~",', "token: '~'\n")
_IDENTIFIER_CONTEXTS = (
    "commit ~\n",
    "sha256:~",
    'checksum = "~"',
    '"integrity": "~",',
    "request_id=~",
    'uuid: "~"',
    'ETag: "~"',
    "md5 ~",
    'public_key = "~"',
    "data:image/png;base64,~",
    "https://cdn.~.js",
)
_PROSE_CONTEXTS = ("and ~", "see ~.", "it (~)", 'name = "~"')

# Each entry is (is_secret, value templates, context templates). Entries listed twice are sampled twice as often.
_FINDING_TEMPLATES = (
    (True, _VENDOR_VALUES, _CREDENTIAL_CONTEXTS + 3 * _PROSE_CONTEXTS),
    (True, _RANDOM_VALUES, _CREDENTIAL_CONTEXTS),
    (True, _RANDOM_VALUES, _CREDENTIAL_CONTEXTS),
    (True, _PASSWORDS, _PASSWORD_CONTEXTS),
    (True, _PASSPHRASES, _PASSPHRASE_CONTEXTS),
    (False, _MESSAGES, _PASSPHRASE_CONTEXTS),
    (False, ("<prose 2 7>",), _LABEL_CONTEXTS),
    (False, _RANDOM_VALUES, _IDENTIFIER_CONTEXTS),
    (False, _DIGESTS, _PROSE_CONTEXTS),
    (False, _NAMES, _CREDENTIAL_CONTEXTS + 4 * _PROSE_CONTEXTS),
    (False, _PLACEHOLDERS, _CREDENTIAL_CONTEXTS + _PASSWORD_CONTEXTS),
)
_GENERIC_PATHS = (
    "",
    "crawl",
    "forum/post",
    "src/main.py",
    "web/app.js",
    ".env",
    "tests/test_app.py",
    "README.md",
)
_PATHS_BY_LABEL = {
    True: ("config/production.yaml", "deploy/settings.ini"),
    False: ("docs/guide.md", "yarn.lock"),
}


def train_starter_model(docs: DataFrame) -> SecretModel:
    """Train a model on the starter findings, using the most common words in ``docs`` as its dictionary."""
    words = common_words(docs)
    return train_secret_model(
        generate_starter_findings(docs.sparkSession, words), words
    )


def generate_starter_findings(
    spark: SparkSession, words: Sequence[str] = (), count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings with columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Identifiers and surrounding prose are sampled from ``words``, such as the most common words in
    the corpus, and from words common in source code.
    """
    vocabulary = _string_array(
        [*CODE_WORDS * (len(words) // len(CODE_WORDS) + 1), *words]
    )
    template_structs = [
        struct(
            _random_choice(_string_array(values), "value").alias("value"),
            concat(
                lit("<prose 0 8> "),
                _random_choice(_string_array(contexts), "place"),
                lit(" <prose 0 8>"),
            ).alias("place"),
            _random_choice(
                _string_array(_GENERIC_PATHS + _PATHS_BY_LABEL[is_secret]), "path"
            ).alias("path"),
            lit(is_secret).alias("is_secret"),
        )
        for is_secret, values, contexts in _FINDING_TEMPLATES
    ]
    row_ids = spark.range(seed * count, (seed + 1) * count, numPartitions=4)
    templates = row_ids.select(
        "id", inline(array(_random_choice(array(*template_structs), "kind")))
    )
    parts = concat(array("value"), split("place", "~"))
    rendered = transform(
        parts, lambda part, index: _fill_template(part, index, vocabulary)
    )
    return templates.select(
        explode(array(rendered)).alias("parts"), "path", "is_secret"
    ).selectExpr(
        "parts[0] AS value",
        f"right(parts[1], {CONTEXT_CHARACTERS}) AS before",
        f"left(parts[2], {CONTEXT_CHARACTERS}) AS after",
        "path",
        "is_secret",
    )


def _string_array(texts: Sequence[str]) -> Column:
    return split(lit("\t".join(texts)), "\t")


def _deterministic_randint(upper_bound: Column, *salts: Column) -> Column:
    """Return a pseudorandom integer in ``[0, upper_bound)``, determined by the row's ``id`` and the salts."""
    return pmod(xxhash64("id", *salts), upper_bound).cast("int")


def _random_choice(choices: Column, namespace: str, *salts: Column) -> Column:
    return choices[_deterministic_randint(size(choices), lit(namespace), *salts)]


def _fill_template(template: Column, salt: Column, vocabulary: Column) -> Column:
    alphabets = create_map(
        *(
            part
            for name, alphabet in _ALPHABETS.items()
            for part in (lit(name), _string_array(alphabet))
        )
    )

    def render_fragment(fragment: Column, index: Column) -> Column:
        kind, min_count, max_count = (split(fragment, " ")[field] for field in range(3))
        count = min_count.cast("int") + _deterministic_randint(
            max_count.cast("int") - min_count.cast("int") + 1, salt, index
        )
        choices = coalesce(try_element_at(alphabets, kind), vocabulary)
        samples = transform(
            array_repeat(choices, count),
            lambda options, n: _random_choice(options, "item", salt, index, n),
        )
        spaced = array_join(samples, " ")
        joined = replace(
            when(kind == "Word", initcap(spaced)).otherwise(spaced), lit(" ")
        )
        return (
            when(index % 2 == 0, fragment)
            .when(kind == "prose", spaced)
            .otherwise(joined)
        )

    return array_join(transform(split(template, "[<>]"), render_fragment), "")
