"""Find secrets in texts and tell them from harmless look-alikes with a random forest.

Candidates are the values of credential fields, whatever their length and signs, and
long runs of letters, digits and ``+/_-=``.  Each is described by its length, by how often the class of character changes within it, by how much of it
common words cover, by whether it looks like part of a path, and by the words around
it.  A random forest trained from labelled findings then removes false positives.
The words of the dictionary are those most common around the labelled findings.
Everything is DataFrame operations and Spark's own forest.

A null text has no candidates; equal candidates in a text are separate findings; an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asset_ledger.llm.sampling import sample_by_key
from asset_ledger.llm.storage import store

# Names of credentials, alone or as part of a field's name, and what stands between name and value.
CREDENTIAL_WORDS = (
    "pass(?:w(?:or)?d|phrase|code|wort)?|pwd|kennwort|contraseña|mot de passe|пароль|secret|token|credential|"
    "authorization|(?:api|access|account|auth|client|encryption|master|private|shared|signing|storage)[ _-]?key")
CREDENTIAL_FIELD = (
    rf"(?iu:{CREDENTIAL_WORDS})(?:s|[_-][A-Za-z0-9_-]{{1,20}}|[A-Z][A-Za-z0-9]{{1,20}})?[\"'`\]]{{0,2}}"
    r"[ \t]{0,4}(?:=>|:=|[=:>]|(?<=[ \t])is(?=[ \t]))[ \t]{0,4}(?:(?i:bearer|basic|token)[ ])?[\"'`]?")
# The first looks back are cheap and rule out nearly every place in a text.
_VALUE = (r"(?<=[=:>\s\"'`])(?<=(?:[=:>]|\bis[ \t]|(?i:bearer|basic|token)[ ])[ \t]{0,4}[\"'`]?)"
          rf"(?<={CREDENTIAL_FIELD})(?!(?i:bearer|basic|token)[ ])"
          r"(?:(?<=\")[^\"\r\n]++(?=\")|(?<=')[^'\r\n]++(?=')|(?<=`)[^`\r\n]++(?=`)"
          r"|(?![=:>])[^\s\"'`<>&]*[^\s\"'`<>&,;.)\]}])")
_IN_URL = r"(?<=:)(?<=://[^\s/:@]{0,40}:)[^\s/@]++(?=@)"
CANDIDATE = rf"(?<![A-Za-z0-9+/_-])(?:{_VALUE}|{_IN_URL}|[A-Za-z0-9+/_-]{{16,}}+={{0,2}})"
CONTEXT_CHARS = 60
DICTIONARY_WORDS = 300
ROWS_PER_LABEL = 5000
FEATURES = ["length", "digits", "capitals", "changes", "distinct_chars", "covered", "slashes", "in_path",
            "named", "assigned", "quoted"]


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, nth (place among the document's candidates), candidate, before and after."""
    holding = docs.where(F.col(text).rlike(CANDIDATE)).select(
        F.col(doc_id).alias("doc_id"), F.split(text, CANDIDATE, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(f"({CANDIDATE})"), F.lit(1)).alias("found")).select(
        "*", F.posexplode("found").alias("nth", "candidate"))
    return holding.select(
        "doc_id", "nth", "candidate",
        # A long field name is a candidate itself and tells what the next one is.
        F.expr(f"right(concat(coalesce(get(found, nth - 1), ''), between[nth]), {CONTEXT_CHARS})").alias("before"),
        F.expr(f"left(between[nth + 1], {CONTEXT_CHARS})").alias("after"))


def _share(pattern: str) -> Column:
    return F.length(F.regexp_replace("candidate", pattern, "")) / F.length("candidate")


def describe(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the feature columns to candidates."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        "candidate", "[A-Z]+", "A"), "[a-z]+", "a"), "[0-9]+", "0")
    words = "|".join(map(re.escape, sorted(dictionary, key=lambda w: (-len(w), w)))) or "(?!)"
    uncovered = F.length(F.regexp_replace(F.lower("candidate"), words, ""))
    return found.select(
        "*", F.length("candidate").cast("double").alias("length"), _share("[^0-9]").alias("digits"),
        _share("[^A-Z]").alias("capitals"), (F.length(kinds) / F.length("candidate")).alias("changes"),
        (F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate")).alias("distinct_chars"),
        (1 - uncovered / F.length("candidate")).alias("covered"), _share("[^/]").alias("slashes"),
        (F.col("before").rlike(r"[./\\:@]$") | F.col("after").rlike(r"^[.@/][A-Za-z]")).cast("double").alias("in_path"),
        F.col("before").rlike(f"(?:{CREDENTIAL_FIELD})$").cast("double").alias("named"),
        F.col("before").rlike("[=:] ?[\"']?$").cast("double").alias("assigned"),
        F.col("before").rlike("[\"']$").cast("double").alias("quoted"))


@dataclass(frozen=True)
class SecretModel:
    forest: RandomForestClassificationModel | None
    dictionary: list[str]


def learn_secrets(findings: DataFrame, per_label: int = ROWS_PER_LABEL, trees: int = 40) -> SecretModel:
    """Train from candidates with ``label`` 1 (a secret) or 0; about ``per_label`` of each are used.

    Without findings of both kinds there is no forest, and every candidate is reported.
    """
    keyed = findings.where(F.col("label").isin(0, 1)).withColumn(
        "key", F.sha2(F.concat_ws(" ", "before", "candidate", "after"), 256))
    sample = store(sample_by_key(keyed, "key", "label", per_label), "secret-findings")
    around = F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")),
                                            F.lit("(?<![a-z])([a-z]{3,})(?![a-z])"), F.lit(1)))
    common = (sample.select(around.alias("word")).groupBy("word").count()
              .orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect())
    dictionary = [row["word"] for row in common]
    if sample.select("label").distinct().count() < 2:
        return SecretModel(None, dictionary)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(describe(sample, dictionary))
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=8, seed=5)
    return SecretModel(forest.fit(rows.select(F.col("label").cast("double"), "features")), dictionary)


def find_secrets(docs: DataFrame, model: SecretModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every candidate in the texts, scored by :func:`score_candidates`."""
    return score_candidates(candidates(docs, doc_id, text), model)


def score_candidates(found: DataFrame, model: SecretModel) -> DataFrame:
    """Every candidate with the forest's probability; ``is_secret`` from 0.5 up.

    The value itself is left out: ``shown`` has up to four of its first characters, at most
    a quarter of it, and ``value_sha256`` tells equal ones.
    """
    rows = describe(found, model.dictionary)
    if model.forest is None:
        scored = rows.withColumn("score", F.lit(1.0))
    else:
        scored = model.forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
                                        ).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "nth", F.col("length").cast("int").alias("length"),
                         F.concat(F.expr("left(candidate, least(4, length(candidate) div 4))"), F.lit("...")).alias("shown"),
                         F.sha2("candidate", 256).alias("value_sha256"), "score",
                         (F.col("score") >= 0.5).alias("is_secret"))
