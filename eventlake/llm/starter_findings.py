"""Synthetic labelled findings for bootstrapping a secret scanner until a team has its own triaged training data.

Every value is generated from hashes of a row number; none is or ever was a working credential.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.secrets import DICTIONARY

# Context preceding a value: keywords that indicate a secret, keywords that indicate a harmless value, and prose.
_SECRET_PREFIXES = (
    "password=",
    'password = "',
    "DB_PASSWD: ",
    '"pwd": "',
    'token = "',
    "?access_token=",
    "api_key: '",
    "export SECRET_KEY=",
    "client_secret=",
    "Authorization: Bearer ",
    "postgres://app:",
)
_PASSWORD_PREFIXES = (
    "password=",
    'password = "',
    '"pwd": "',
    "DB_PASSWD=",
    "'password' => '",
)
_AMBIGUOUS_PREFIXES = (
    "the key: ",
    "a secret: ",
    "key=",
    "next token: ",
    "Password: ",
    "auth = ",
    '"key": "',
)
_HARMLESS_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    "request_id=",
    '"etag": "',
    "version: ",
    'name = "',
    "colour: ",
)
_PROSE_PREFIXES = (
    "",
    "and then ",
    "as it says in the ",
    "was there.\n",
    "see (",
    "the key to it is ",
)
_SUFFIXES = ("", "\n", '"\n', " and so on", ", which", ". The")
_PATHS = (
    "",
    "web",
    "src/app.py",
    ".env",
    "deploy/config.yaml",
    "docs/guide.md",
    "tests/test_app.py",
    "deps.lock",
)


def starter_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate credentials in well-known formats, random values identifiable as secrets only by context, and
    common false positives: digests, ids, numbers, long words, identifiers, paths and placeholders.
    """

    def random_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(
            F.xxhash64("id", F.lit(f"{seed} {salt}")), F.lit(upper_bound)
        ).cast("int")

    def random_choice(salt: str, choices: Sequence[str | Column]) -> Column:
        return F.get(F.array(*map(F.lit, choices)), random_int(salt, len(choices)))

    def take_chars(
        column: str, min_length: int, max_length: int | None = None
    ) -> Column:
        return F.left(
            column,
            min_length
            + random_int("length", (max_length or min_length) - min_length + 1),
        )

    def join_parts(separator: str, *parts: str | Column) -> Column:
        return F.concat_ws(separator, *map(F.lit, parts))

    digest = F.sha2(F.concat_ws(" ", "id", F.lit(seed)), 512)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), r"\s|=", "")
    dictionary = F.split(F.lit(" ".join(DICTIONARY)), " ")
    base_df = spark.range(count, numPartitions=1).select(
        "id",
        digest.alias("hex"),
        base64.alias("base64"),
        F.translate(base64, "+/", "").alias("mixed"),
        F.translate(F.lower(base64), string.digits + "+/", "aeiouaeioeea").alias(
            "letters"
        ),
        F.translate(digest, "abcdef", "").alias("digits"),
        *[
            F.get(dictionary, random_int(name, len(DICTIONARY))).alias(name)
            for name in ("a", "b", "c", "d")
        ],
    )
    words = [F.col(name) for name in ("a", "b", "c", "d")]
    credentials = [
        join_parts("", "AKIA", F.upper(take_chars("mixed", 16))),
        join_parts("", "AKIA", F.upper(take_chars("letters", 16))),
        join_parts(
            "",
            random_choice("service", ["ghp_", "glpat-", "sk_live_", "sk-", "AIza"]),
            take_chars("mixed", 20, 48),
        ),
        join_parts("-", "xoxb", take_chars("digits", 12), take_chars("mixed", 24)),
        join_parts(
            ".",
            join_parts("", "eyJ", take_chars("mixed", 17)),
            F.reverse(take_chars("mixed", 40, 70)),
            take_chars("mixed", 43),
        ),
        join_parts(
            "\n",
            "-----BEGIN PRIVATE KEY-----",
            F.col("base64"),
            "-----END PRIVATE KEY-----",
        ),
    ]
    random_values = [
        take_chars("hex", 12, 64),
        take_chars("mixed", 10, 48),
        take_chars("base64", 20, 64),
    ]
    symbol = random_choice("symbol", list("!#%&,;:?@<>)"))
    passwords = [
        join_parts(
            "",
            F.initcap(words[0]),
            take_chars("digits", 2, 4),
            "!",
            take_chars("mixed", 3, 6),
        ),
        join_parts("", take_chars("letters", 3, 9), take_chars("digits", 1, 4)),
        join_parts(
            "",
            take_chars("mixed", 2, 9),
            symbol,
            F.right("mixed", 2 + random_int("rest", 8)),
            take_chars("digits", 1),
        ),
    ]
    phrases = [
        take_chars("letters", 2, 12),
        join_parts(
            " ", take_chars("letters", 3, 8), words[0], F.right("letters", F.lit(6))
        ),
    ]
    harmless_values = [
        take_chars("letters", 16, 32),
        F.initcap(take_chars("letters", 16, 32)),
        F.upper(take_chars("letters", 16, 32)),
        take_chars("digits", 16, 20),
        F.regexp_replace(
            take_chars("hex", 32), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
        ),
        join_parts(
            "", words[0], *map(F.initcap, words[1:]), take_chars("digits", 0, 2)
        ),
        join_parts("/", "", *words),
    ]
    placeholders = [
        join_parts("_", "your", *words[:2], "here"),
        F.upper(join_parts("_", *words[:3])),
        join_parts(".", *words[:3]),
        join_parts("", "${", F.upper(join_parts("_", *words[:2])), "}"),
        F.repeat(
            random_choice("filler", ["x", "X", "*", "0"]), 8 + random_int("length", 32)
        ),
        random_choice(
            "blank",
            ["null", "None", "true", "false", "***", "...", "xxx", "<password>"],
        ),
        join_parts(
            "",
            words[0],
            ".",
            words[1],
            random_choice("call", ["()", '("', '["']),
            F.upper(words[2]),
        ),
    ]
    categories = [
        (
            credentials,
            _SECRET_PREFIXES + _HARMLESS_PREFIXES + 3 * _PROSE_PREFIXES,
            True,
        ),
        (random_values + passwords, _SECRET_PREFIXES, True),
        (passwords + phrases + [take_chars("digits", 4, 10)], _PASSWORD_PREFIXES, True),
        (phrases + words[:1], _AMBIGUOUS_PREFIXES + _HARMLESS_PREFIXES, False),
        (random_values, _HARMLESS_PREFIXES + _PROSE_PREFIXES, False),
        (harmless_values, _HARMLESS_PREFIXES + 3 * _PROSE_PREFIXES, False),
        (placeholders, _SECRET_PREFIXES + _PROSE_PREFIXES, False),
    ]
    values, contexts, labels = zip(*categories)
    return base_df.select(
        random_choice(
            "kind", [random_choice("value", choices) for choices in values]
        ).alias("value"),
        random_choice(
            "kind", [random_choice("before", choices) for choices in contexts]
        ).alias("before"),
        random_choice("after", _SUFFIXES).alias("after"),
        random_choice("path", _PATHS).alias("path"),
        random_choice("kind", labels).alias("is_secret"),
    )
