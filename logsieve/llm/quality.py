"""Quality rules: a ledger of rule failures per document, and policies applied to it later.

``quality_ledger`` reads every text once. It stores the measurements and one
bit for each failed rule, so a change of policy, or the question which rule
costs how many documents, needs no second look at the texts: policies are
masks over the bits (``apply_policy``) and ablations count documents per
pattern of failed bits (``rule_ablation``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.words import WHITE_SPACE, let, word_characters, words

WINDOW = 5
SYMBOLS = "#*$%&|<>"

#: What makes a document fail each rule, over the measurements. A rule's place in this list is its bit, so new rules go last.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "many_symbols": "5 * n_symbols > n_words",
    "odd_word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 20 * n_words)",
}

#: The rules that each version of the policy applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "repeated_lines", "many_symbols", "odd_word_length"),
}


def _mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(name) for name in rules)


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs more than once, by sorting (hash, position)."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(s: Column) -> Column:
        twin = lambda x, i: ((i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | F.coalesce(
            F.get(s, i + 1)["h"] == x["h"], F.lit(False)
        )
        return F.array_sort(F.transform(F.filter(s, twin), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        return F.aggregate(
            F.transform(p, lambda x, i: F.when(i == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), x - F.get(p, i - 1)))),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        )

    return let(let(placed, positions), covered)


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with measurements of the whole text and ``failure_bits``.

    Measurements (long): ``n_words``; ``word_chars``, code points in words;
    ``n_symbols``, characters of ``#*$%&|<>``; ``n_lines``, lines with a word;
    ``n_dup_lines``, those equal to an earlier line; ``n_repeat_words``, words
    in five-word windows that occur twice or more in the text. A NULL or empty
    text has no words and fails ``few_words``. Repeated rows stay repeated.
    Existing columns with one of these names are replaced.
    """
    known = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "failure_bits"]
    kept = [c for c in docs.columns if c != text and c not in known]
    whole = F.coalesce(F.col(text), F.lit(""))
    has_word = lambda line: F.translate(line, WHITE_SPACE, "") != ""
    read = docs.select(
        *[F.col(f"`{c}`") for c in kept],
        words(F.col(text)).alias("__words"),
        F.filter(F.split(whole, "\n"), has_word).alias("__lines"),
        word_characters(whole).alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    last = F.size("__words") - WINDOW
    window = lambda i: F.xxhash64(*[F.get(F.col("__words"), i + k) for k in range(WINDOW)])
    hashed = read.select(
        *[F.col(f"`{c}`") for c in kept],
        "word_chars",
        "n_symbols",
        F.size("__words").cast("long").alias("n_words"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)).alias("__windows"),
    )
    repeats = F.size("__windows") > F.size(F.array_distinct("__windows"))
    # As a generated row, so that filters on measurements run after them and don't repeat their expressions.
    measurements = F.struct(
        "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.when(repeats, _repeated_words(F.col("__windows"))).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"),
    )
    measured = hashed.select(*[F.col(f"`{c}`") for c in kept], F.inline(F.array(measurements)))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failure_bits").bitwiseAND(F.lit(_mask(POLICIES[policy]))) == 0


def apply_policy(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with ``base_failed`` (fails the base policy) and ``kept`` (passes ``policy`` and the base policy)."""
    return ledger.withColumn("base_failed", ~passes("base")).withColumn("kept", passes("base") & passes(policy))


def accepted(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text passes ``policy`` and the base policy."""
    ledger = quality_ledger(docs.select(F.struct("*").alias("__doc"), "text"))
    return apply_policy(ledger, policy).filter("kept").select("__doc.*")


def rule_ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only this rule removes.

    Documents are first counted per pattern of failed bits, so what follows
    works on at most one row per pattern, whatever the number of documents.
    """
    patterns = ledger.groupBy(
        F.col("failure_bits").bitwiseAND(F.lit(_mask(POLICIES[policy]))).alias("pattern")
    ).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(_mask((name,))).alias("bit")) for name in POLICIES[policy]
    ])
    each = patterns.select("pattern", "n", F.explode(rules).alias("r")).select("pattern", "n", "r.rule", "r.bit")
    failed = F.col("pattern").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("pattern") == F.col("bit"), F.col("n")).otherwise(0)).alias("removed_by_it_alone"),
    )
