"""Quality rules as a bitmask ledger.

`rule_ledger` evaluates every rule once per document and stores the failures as
bits beside the measurements they came from. Policies are versioned masks over
those bits: `apply_policy` turns a ledger into verdicts, and `ablation` counts
what each rule of a policy rejects, alone and with the others, without touching
a text again.

Everything is built from column functions, so texts never leave the JVM and no
row is shuffled. A null text counts as an empty one and fails `few_words`.
Repeated rows get equal verdicts; an empty table gives an empty ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8

# Bit of each rule in the ledger. Bits are never reused, so old ledgers stay readable.
RULES = {"few_words": 0, "repeated_windows": 1, "repeated_lines": 2, "symbols": 3, "word_length": 4}

# Rules that reject a document, by policy version.
POLICIES = {
    "length-and-repeats": ("few_words", "repeated_windows"),
    "default": ("few_words", "repeated_windows", "repeated_lines", "symbols", "word_length"),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def policy_mask(policy: str) -> int:
    return sum(1 << RULES[rule] for rule in POLICIES[policy])


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """The measurements of each text, in columns of one struct named `m`.

    Columns under `m` cannot clash with those of the input.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(F.struct("*").alias("row"), body.alias("body"), words.alias("words"), lines.alias("lines"))
    rows = rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("body", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("h"))
    # Hashes of 2, 4 and then 8 consecutive words, each from two neighbouring halves.
    half = 1
    while half < WINDOW:
        left = F.slice("h", F.lit(1), F.greatest(F.size("h") - half, F.lit(0)))
        right = F.slice("h", F.lit(half + 1), F.greatest(F.size("h") - half, F.lit(0)))
        rows = rows.withColumn("h", F.zip_with(left, right, lambda a, b: F.xxhash64(a, b)))
        half *= 2
    repeats = F.size(F.array_distinct("h")) < F.size("h")
    rows = rows.withColumn("sorted", F.when(repeats, F.sort_array(
        F.transform("h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    # Starts of windows that equal a neighbour in hash order, in text order.
    pairs = F.zip_with(F.slice("sorted", F.lit(1), F.size("sorted") - 1),
                       F.slice("sorted", F.lit(2), F.size("sorted") - 1),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))))
    rows = rows.withColumn("starts", F.when(F.col("sorted").isNotNull(), starts))
    gaps = F.zip_with(F.slice("starts", F.lit(1), F.size("starts") - 1),
                      F.slice("starts", F.lit(2), F.size("starts") - 1),
                      lambda a, b: F.least(b - a, F.lit(WINDOW)).cast("long"))
    covered = F.when(F.col("starts").isNull(), F.lit(0)).otherwise(_total(gaps) + WINDOW).cast("long")
    return (rows.withColumn("n_repeat_words", covered)
            .select("row", F.struct(*MEASURES).alias("m")))


def _failures() -> dict[str, Column]:
    m = F.col("m")
    return {
        "few_words": m["n_words"] < 20,
        "repeated_windows": 100 * m["n_repeat_words"] > 30 * m["n_words"],
        "repeated_lines": 2 * m["n_dup_lines"] > m["n_lines"],
        "symbols": 4 * m["n_symbols"] > m["word_chars"],
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    }


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: `row` (the input row), `m` (measurements), `failed` (rule bits)."""
    failed = F.lit(0).cast("long")
    for rule, fails in _failures().items():
        failed = failed.bitwiseOR(F.when(fails, F.lit(1 << RULES[rule]).cast("long")).otherwise(F.lit(0).cast("long")))
    return _measured(docs, text).select("row", "m", failed.alias("failed"))


def passes(policy: str = "default", failed: str = "failed") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def apply_policy(ledger: DataFrame, policy: str = "default") -> DataFrame:
    """The input rows that a policy keeps, with their own columns only.

    Rejected rows explode to nothing. A filter would move below the measurements,
    which would then be computed anew for every place that names them.
    """
    return ledger.select(F.explode(F.when(passes(policy), F.array("row"))).alias("row")).select("row.*")


def ablation(ledger: DataFrame, policy: str = "default") -> DataFrame:
    """What each rule of a policy rejects: `rejected` in all, `only` where no other rule of it fails."""
    mask = policy_mask(policy)
    by_bits = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask).cast("long")).alias("failed")).count()
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << RULES[rule]).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    return (by_bits.select("failed", "count", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only")))
