"""Detects and redacts credentials in text using only built-in Spark functions.

A broad regex generates candidates. A random forest trained on labelled findings filters out false positives by
length, character transitions, dictionary coverage, path and neighbouring words. The trained forest is compiled
to a single SQL expression, so scanning needs no model object, no Python UDF and no shuffle of document text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.corpus import deduplicate_by_id, select_texts
from eventlake.runtime import cached

MAX_TRAINING_FINDINGS = 20_000
MASK = "[SECRET]"

# Words that are common in identifiers, paths and placeholders.
DICTIONARY = tuple(
    """access account address admin application base buffer build cache change check class client code config
    connection content context count create data default delete demo description document dummy error event example
    factory field file filter folder format function group handler header here home image index input insert item
    key length library line list load local login main manager message method model module name node number object
    option order output package page password path placeholder private process project property public query read
    record replace request resource response result sample secret server service session setting source start state
    status store stream string system table test text time token type update user value version view write
    your""".split()
)

_CONTEXT_CHARS = 48
_PASSWORD_WORDS = "password|passwd|pwd"
_SECRET_WORDS = f"{_PASSWORD_WORDS}|secret|token|key|credential|auth|bearer"
_ASSIGNMENT_PREFIX = r"""[=:](?:=>?|>)?+[ \t]*+["']?"""
# Values that are candidates by format alone, regardless of any preceding keyword.
_SECRET_FORMATS = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
        r"""[=:][ \t]{0,2}(?!["']?-----BEGIN)(?:["'][^\s"']{8,}+|[^\s"',;=:&?@<>()]{8,}+={0,2}+(?!\w))""",
        r"(?<![\w+/-])(?:eyJ[\w-]++\.[\w-]++\.[\w-]++|[\w+/-]{16,}+(?:={1,2}+(?!\S))?)",
    ]
)
_SECRET_ASSIGNMENT = (
    rf"""[=:](?<=(?i:{_SECRET_WORDS})["']?[ \t]{{0,32}}[=:])(?:=>?|>)?+"""
)
_SECRET_VALUE_PREFIX = rf"""{_SECRET_ASSIGNMENT}[ \t]*+(?!["']?-----BEGIN)"""
_QUOTED = "|".join(rf"{quote}(?:[^{quote}\\\n]++|\\.)++(?={quote})" for quote in "\"'")
# Matches up to whitespace, a closing quote, or another secret assignment whose value may extend past them.
_UNQUOTED = (
    rf"""["']?+(?!["'])(?:(?!{_SECRET_ASSIGNMENT}[ \t"']|["'](?:[\s,;)\]}}>]|$))\S)++"""
)
_CANDIDATE = f"{_SECRET_VALUE_PREFIX}(?:{_QUOTED}|{_UNQUOTED})|{_SECRET_FORMATS}"
# A matched value may be a list of settings, of which only one is a secret.
_CANDIDATE_PART = rf"""{_SECRET_VALUE_PREFIX}["']?+[^\s"',;&?]++|{_SECRET_FORMATS}"""
# Credential prefixes used by well-known services.
_KNOWN_CREDENTIAL_PREFIX = r"^(A[KS]IA[A-Z0-9]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ|-----BEGIN)"
_HARMLESS_WORDS = r"commit|revision|sha\d*|md5|checksum|digest|hash|etag|uuid|id|version|url|path|name"


@dataclass(frozen=True)
class Scanner:
    """Secret scanner. ``forest`` is SQL over the ``features`` array, giving the fraction of trees voting secret."""

    forest: str
    dictionary: Sequence[str]
    threshold: float = 0.5

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a ``score`` column to findings that have ``value``, ``before``, ``after`` and ``path``."""
        feature_array = _features_of(findings, self.dictionary)
        featurized = findings.select(
            F.struct("*").alias("row"), feature_array.alias("features")
        )
        return featurized.select("row.*", F.expr(self.forest).alias("score"))

    def find(self, docs: DataFrame, path_col: str = "source") -> DataFrame:
        """Return each secret's ``doc_id``, 0-based ``start`` and ``length`` in code points, ``score``, and a
        ``preview`` of its first characters. The secret itself is not copied into the result.

        ``path_col`` names the column with each text's source path; the column may be null or missing. A null or
        empty text has no findings. Rows with a null id are dropped, rows are deduplicated by id, other columns
        are ignored, and empty input returns no rows.
        """
        scanned = self._scanned(select_texts(docs, _path_of(docs, path_col)))
        exploded = scanned.select(
            "doc_id",
            F.posexplode_outer(F.arrays_zip("matches", "gaps", "scores")).alias(
                "n", "hit"
            ),
        )
        candidates = exploded.filter("hit.matches IS NOT NULL").select(
            "doc_id",
            "n",
            (F.length("hit.gaps") + F.length("hit.matches")).alias("advance"),
            F.length(_extract_value(F.col("hit.matches"))).alias("length"),
            F.col("hit.scores").alias("score"),
            F.left(_extract_value(F.col("hit.matches")), F.lit(4)).alias("preview"),
        )
        start = F.sum("advance").over(
            Window.partitionBy("doc_id").orderBy("n")
        ) - F.col("length")
        findings = candidates.select(
            "doc_id", start.alias("start"), "length", "score", "preview"
        )
        return findings.filter(F.col("score") >= self.threshold)

    def redact(
        self, docs: DataFrame, path_col: str = "source", mask: str = MASK
    ) -> DataFrame:
        """Replace each secret with ``mask``, preserving all columns. Other text, including null, is unchanged.
        See ``find`` for the remaining edge cases."""

        def mask_if_secret(match: Column, score: Column) -> Column:
            masked = F.concat(
                F.regexp_extract(match, f"^{_ASSIGNMENT_PREFIX}", 0), F.lit(mask)
            )
            return F.when(score >= self.threshold, masked).otherwise(match)

        unique_docs = deduplicate_by_id(docs).select(
            F.struct("*").alias("row"), "text", _path_of(docs, path_col)
        )
        replacements = F.zip_with("matches", "scores", mask_if_secret)
        segments = F.zip_with(
            "gaps", replacements, lambda gap, match: F.concat_ws("", gap, match)
        )
        redacted_text = F.coalesce(F.array_join(segments, ""), "text")
        return (
            self._scanned(unique_docs)
            .select(F.col("row").withField("text", redacted_text).alias("row"))
            .select("row.*")
        )

    def _scanned(self, docs: DataFrame) -> DataFrame:
        """Add the candidates as ``matches``, their ``scores``, and the ``gaps`` around them if there are any.

        A candidate gets the maximum score of itself and its submatches, to catch secrets inside benign values.
        """

        def expand_candidate(candidate: Column) -> Column:
            def split_by(pattern: str) -> Column:
                parts = F.regexp_extract_all(
                    candidate["match"], F.lit(pattern), 0
                ).alias("parts")
                return F.struct(
                    candidate.alias("whole"),
                    parts,
                    F.split(candidate["match"], pattern).alias("gaps"),
                )

            submatches = F.transform(
                F.array(split_by(_CANDIDATE_PART), split_by(_SECRET_FORMATS)),
                add_context,
            )
            return F.array_distinct(F.concat(F.array(candidate), F.flatten(submatches)))

        def add_context(split: Column) -> Column:
            return _with_context(
                split["parts"],
                split["gaps"],
                split["whole"]["before"],
                split["whole"]["after"],
            )

        def extract_features(candidate: Column) -> Column:
            prefix = F.regexp_extract(candidate["match"], f"^{_ASSIGNMENT_PREFIX}", 0)
            before = F.right(
                F.concat(candidate["before"], prefix), F.lit(_CONTEXT_CHARS)
            )
            return features(
                _extract_value(candidate["match"]),
                before,
                candidate["after"],
                F.col("path"),
                self.dictionary,
            )

        candidates = _with_context(
            F.col("matches"), F.col("gaps"), F.lit(""), F.lit("")
        )
        scores_sql = f"transform(described, parts -> array_max(transform(parts, features -> {self.forest})))"
        return (
            docs.withColumn(
                "matches", F.regexp_extract_all("text", F.lit(_CANDIDATE), 0)
            )
            .withColumn(
                "gaps", F.when(F.size("matches") > 0, F.split("text", _CANDIDATE))
            )
            .withColumn(
                "described",
                F.transform(
                    candidates,
                    lambda candidate: F.transform(
                        expand_candidate(candidate), extract_features
                    ),
                ),
            )
            .withColumn("scores", F.expr(scores_sql))
        )


def train_scanner(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = MAX_TRAINING_FINDINGS,
    num_trees: int = 15,
    max_depth: int = 8,
) -> Scanner:
    """Fit the forest on findings with ``value``, the text ``before`` and ``after`` it, ``path`` and ``is_secret``.

    Findings without a value or label are ignored. At most ``max_findings`` are sampled by lowest hash, so
    training is deterministic. Both classes must be present.
    """
    valid_findings = findings.filter("value != '' AND is_secret IS NOT NULL")
    labelled = valid_findings.select("value", "before", "after", "path", "is_secret")
    sample = labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_findings)
    feature_vector = array_to_vector(_features_of(sample, dictionary)).alias("features")
    with cached(
        sample.select(feature_vector, F.col("is_secret").cast("double").alias("label"))
    ) as training_data:
        if training_data.agg(F.min("label") < F.max("label")).first()[0] is not True:
            raise ValueError("training needs both true and false findings")
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=3,
            featureSubsetStrategy="0.5",
            seed=0,
        )
        trees = classifier.fit(training_data).trees
    votes_sql = " + ".join(
        _tree_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in trees
    )
    return Scanner(f"({votes_sql}) / {num_trees}", dictionary)


def features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build a candidate's feature vector as an array of doubles."""

    def matches_per_char(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.length(value)

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    feature_cols = [
        F.length(value),
        matches_per_char("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        matches_per_char("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        matches_per_char("(?i)[aeiouy][a-z&&[^aeiouy]]"),
        matches_per_char(r"(.)(?=\1)"),
        matches_per_char("[0-9]"),
        matches_per_char("[A-Z]"),
        matches_per_char("[-_./]"),
        1
        - F.length(F.regexp_replace(F.lower(value), dictionary_pattern, ""))
        / F.length(value),
        value.rlike(_KNOWN_CREDENTIAL_PREFIX),
        path.rlike(r"(?i)test|example|sample|fixture|\.md$|\.lock$"),
        path.rlike(r"(?i)\.env|config|credential|setting|\.ya?ml$|\.pem$"),
        before.rlike(
            rf"(?i)({_SECRET_WORDS})(\W{{1,6}}|\W?[ \t]*{_ASSIGNMENT_PREFIX})$|://\w+:$"
        ),
        before.rlike(
            rf"""(?i)({_PASSWORD_WORDS})(=|\W?[ \t]*{_ASSIGNMENT_PREFIX}(?<=["']))$"""
        ),
        value.rlike(
            r"(?i)^(null|none|nil|true|false|undefined)\W*$|^(\$\{|\{\{|<\w+>$)|^[a-z_.]+[(\[]"
        ),
        before.rlike(rf"(?i)(?<![a-z])({_HARMLESS_WORDS})\W{{1,6}}$"),
        before.rlike(f"{_ASSIGNMENT_PREFIX}$"),
        after.rlike(r"(?i)^\W{0,6}(example|sample|placeholder|dummy)"),
    ]
    return F.array(
        *[F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in feature_cols]
    )


def _features_of(findings: DataFrame, dictionary: Sequence[str]) -> Column:
    return features(
        *[findings[name] for name in ("value", "before", "after", "path")], dictionary
    )


def _with_context(
    matches: Column, gaps: Column, outer_before: Column, outer_after: Column
) -> Column:
    """Return each ``match`` with the text ``before`` and ``after`` it, using the outer context at either end."""

    def add_context(match: Column, index: Column) -> Column:
        preceding = F.concat_ws(
            "", F.coalesce(F.get(matches, index - 1), outer_before), F.get(gaps, index)
        )
        following = F.concat_ws(
            "",
            F.get(gaps, index + 1),
            F.when(index + 1 == F.size(matches), outer_after),
        )
        context_chars = F.lit(_CONTEXT_CHARS)
        context_cols = F.right(preceding, context_chars).alias("before"), F.left(
            following, context_chars
        ).alias("after")
        return F.struct(match.alias("match"), *context_cols)

    return F.transform(matches, add_context)


def _extract_value(match: Column) -> Column:
    return F.regexp_replace(match, f"^{_ASSIGNMENT_PREFIX}", "")


def _path_of(docs: DataFrame, path_col: str) -> Column:
    return (
        (F.col(path_col) if path_col in docs.columns else F.lit(None))
        .cast("string")
        .alias("path")
    )


def _tree_sql(lines: Iterator[str]) -> str:
    """Compile a tree's ``toDebugString`` lines to SQL. Each split is a condition, a subtree, "Else", a subtree."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return str(round(float(line.split()[-1])))
    feature_idx, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_sql(lines)
    _ = next(lines)
    right_sql = _tree_sql(lines)
    return f"IF(features[{feature_idx}] <= {threshold}D, {left_sql}, {right_sql})"
