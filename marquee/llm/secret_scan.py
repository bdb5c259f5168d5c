"""Credentials in texts, with a random forest that removes false positives.

Every word of eight characters or more with a digit is a candidate, every word
of sixteen with an inner capital, and whatever follows a credential word and a
sign, as in ``password = "..."``.  A forest learned from labelled findings tells
credentials from checksums, numbers and file names by the candidate itself, the
words beside it and the path it was found in.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.stored import Stored

#: A candidate anywhere: eight characters of keys and hashes or more with a digit, or sixteen with a capital after a small letter.
CANDIDATE = r"(?<![A-Za-z0-9_+/=.-])(?:(?=[A-Za-z_+/=.-]*+[0-9])[A-Za-z0-9_+/=.-]{8,}+|(?=[A-Za-z_+/=.-]*?[a-z][A-Z])[A-Za-z0-9_+/=.-]{16,}+)"
#: Words that stand beside credentials, and words that stand beside look-alikes.
CREDENTIAL_WORDS = "access|api|apikey|auth|bearer|credential|credentials|key|passwd|password|private|pwd|secret|token"
#: A credential word with a sign, and the value given to it: what stands in quotes on one line, or one word up to the next name.
ASSIGNED = (
    rf"((?:(?<![A-Za-z])(?i:{CREDENTIAL_WORDS})|(?<=[a-z])(?:{'|'.join(w.capitalize() for w in CREDENTIAL_WORDS.split('|'))}))"
    r"""(?![A-Za-z])["']?\]?\s*(?:=>|:=|==|[:=])\s*)"""
    r"""("[ \t]*+[^"\s][^"\r\n]*+"|'[ \t]*+[^'\s][^'\r\n]*+'"""
    r"""|(?:[^\s"',;&)\]}>]++|[,;&)\]}>](?![\s"',;&)\]}>]|\z|[A-Za-z_. -]{1,40}[=:]))+)""")
#: Characters that no text may hold, put around such values while a text is cut into words.
OPEN, CLOSE = "\ufdd0", "\ufdd1"
HARMLESS_WORDS = "build|checksum|commit|digest|example|hash|id|md5|phone|placeholder|revision|sample|sha1|sha256|test|uuid|version"
#: Paths that hold made-up credentials more often than real ones.
HARMLESS_PATHS = "doc|docs|example|examples|fixture|fixtures|mock|sample|samples|spec|test|tests"
#: Common words that names and identifiers are made of and random strings are not.
DICTIONARY = ("about|after|back|base|call|class|client|code|config|count|create|data|date|default|error|event|field|file|find|first|form|from|func|"
              "group|handler|have|index|info|item|last|line|link|list|load|local|main|make|manager|message|model|name|node|object|option|order|page|"
              "param|path|point|process|query|read|request|response|result|server|service|state|string|system|table|that|this|time|type|update|user|"
              "value|version|view|with|work|write")
#: Rows from which the forest learns at most, chosen by a hash of the finding.
SAMPLE_ROWS = 50_000

FEATURES = ["length", "changes", "upper", "lower", "digits", "distinct", "dictionary", "after_sign", "credential_word", "harmless_word", "harmless_path"]


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every text: ``doc_id``, ``path``, ``word`` (its place among the words), ``before``, ``candidate``, ``after``.

    A quoted value given to a credential word counts as one word.
    Null and empty texts have none; a null path counts as no path.
    """
    plain = lambda text: F.translate(text, OPEN + CLOSE, "")
    text = F.regexp_replace(plain(F.col("text")), ASSIGNED, f"$1{OPEN}$2{CLOSE}")
    marked = docs.select("doc_id", "path", text.alias("text")).where(F.col("text").rlike(f"{OPEN}|{CANDIDATE}"))
    word = rf"(?:[^\s{OPEN}]++|{OPEN}[^{CLOSE}]*+{CLOSE})++"
    marked = marked.select("doc_id", "path", F.regexp_extract_all("text", F.lit(word), F.lit(0)).alias("words"))
    # First the few places with a candidate, then the words around each.
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda k: F.get("words", k).rlike(f"{OPEN}|{CANDIDATE}"))
    found = marked.select("doc_id", "path", F.explode(places).alias("word"), F.col("words"))
    near = lambda first, n: F.array_join(F.slice("words", F.greatest(F.lit(1), first), n), " ")
    found = found.select("doc_id", "path", "word", plain(near(F.col("word") - 1, F.least(F.lit(2), F.col("word")))).alias("left"),
                         F.get("words", F.col("word")).alias("own"), plain(near(F.col("word") + 2, F.lit(2))).alias("after"))
    each = found.withColumn("candidate", F.explode(F.regexp_extract_all("own", F.lit(f"({OPEN}[^{CLOSE}]*+|{CANDIDATE})"), 1)))
    # In key=value the name before the sign is a neighbour, not part of the value.
    assigned = F.col("candidate").startswith(OPEN)
    value = F.when(assigned, F.regexp_extract("candidate", rf"""^{OPEN}(["']?)\s*(.*?)\s*\1$""", 2)).otherwise(
        F.regexp_extract("candidate", r"^(?:[A-Za-z_.-]+=)?(.*)$", 1))
    start = F.when(assigned, F.concat(F.call_function("substring_index", F.col("own"), F.col("candidate"), F.lit(1)), F.regexp_extract("candidate", f"^{OPEN}([\"']?)", 1)))
    start = F.coalesce(start, F.call_function("substring_index", F.col("own"), value, F.lit(1)))
    before = F.concat_ws(" ", "left", plain(start))
    return each.select("doc_id", "path", "word", before.alias("before"), value.alias("candidate"), "after")


def _share(pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace("candidate", pattern, "")) / F.greatest(F.length("candidate"), F.lit(1))


def with_features(found: DataFrame) -> DataFrame:
    """The findings with one number for each of ``FEATURES``."""
    around = F.lower(F.concat_ws(" ", "before", "after"))
    holds = lambda text, words: F.coalesce(F.lower(text).rlike(rf"(?<![a-z0-9])({words})(?![a-z0-9])"), F.lit(False)).cast("double")
    change = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    return found.withColumns({
        "length": F.length("candidate").cast("double"),
        "changes": F.regexp_count("candidate", F.lit(change)) / F.greatest(F.length("candidate"), F.lit(1)),
        "upper": _share("[A-Z]"), "lower": _share("[a-z]"), "digits": _share("[0-9]"),
        "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / F.greatest(F.length("candidate"), F.lit(1)),
        "dictionary": _share(f"(?i)({DICTIONARY})"),
        "after_sign": F.coalesce(F.col("before").rlike(r"[=:][\s\"']*$"), F.lit(False)).cast("double"),
        "credential_word": holds(around, CREDENTIAL_WORDS), "harmless_word": holds(around, HARMLESS_WORDS), "harmless_path": holds(F.col("path"), HARMLESS_PATHS),
    })


def learned_forest(findings: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 17) -> PipelineModel | None:
    """A forest from labelled findings: the columns of ``candidates`` and ``is_secret``.

    At most ``sample_rows`` findings are used; those without a candidate or
    label teach nothing.  Without both labels there is no forest.
    """
    known = findings.where("candidate is not null and is_secret is not null")
    sample = known.orderBy(F.xxhash64("candidate", "before"), "candidate", "before").limit(sample_rows)
    # Stored, as every level of the trees reads it again.
    rows = Stored(findings.sparkSession, "secret-forest")(with_features(sample).select(*FEATURES, F.col("is_secret").cast("double").alias("is_secret")), "sample")
    if rows.select("is_secret").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="is_secret", featuresCol="features", numTrees=30, maxDepth=6, seed=seed, featureSubsetStrategy="sqrt")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def secrets(docs: DataFrame, forest: PipelineModel | None) -> DataFrame:
    """The candidates of all texts with ``score``, the forest's vote, and ``is_secret``, whether most trees agree.

    ``docs`` has ``doc_id``, ``text`` and ``path``.  Without a forest every
    candidate stays, with a null score.
    """
    found = candidates(docs)
    if forest is None:
        return found.withColumns({"score": F.lit(None).cast("double"), "is_secret": F.lit(True)})
    voted = forest.transform(with_features(found)).withColumn("score", vector_to_array("probability")[1])
    return voted.select(*found.columns, "score", (F.col("score") >= 0.5).alias("is_secret"))
