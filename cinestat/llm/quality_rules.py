"""Quality rules as a ledger: measure once, store failure bits, decide later.

Every rule is evaluated once per document. The ledger keeps the measurements and one ``bigint``
with a bit per failed rule. A policy is a named, versioned set of rules, so accepting a new policy
or asking what a rule contributes needs the ledger only, never the texts again.

Words are runs of characters other than ASCII white space. NULL text counts as text without words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.expressions import let, text_or_empty
from cinestat.sources import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")

# Bits of a window's sort key that hold its position; the rest hold its hash.
POSITION_BITS = 22

# The rules in bit order. A rule maps a struct of measurements to "failed".
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "shouting": lambda m: 2 * m["n_upper"] > m["word_chars"],
    "long_words": lambda m: m["word_chars"] > 20 * m["n_words"],
}

# Versioned policies. "base" is the part every later version keeps.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": ("too_few_words", "repeated_phrases", "many_symbols"),
    "v2": tuple(RULES),
}
DEFAULT_POLICY = "v2"


def policy_mask(policy: str) -> int:
    """The failure bits that ``policy`` looks at."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def repeated_words(words: Column) -> Column:
    """Words covered by a three-word window that occurs at least twice in ``words``.

    The windows are sorted by hash, so equal ones become neighbours; neighbours are then compared
    word by word. The position sits in the low bits of the sort key, which keeps the sort on plain
    numbers. Texts with more words than the position bits can count sort (hash, position) pairs.
    """
    low = (1 << POSITION_BITS) - 1

    def window_hash(word: Column, i: Column) -> Column:
        return F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))

    def window(at: Column) -> list[Column]:
        return [at, at + 1, at + 2]

    def covered(keys: Column, same_hash: Callable[[Column, Column], Column], at: Callable[[Column], Column]) -> Column:
        """Words in windows that equal their neighbour in the sorted ``keys``."""

        def neighbours(key: Column, i: Column) -> Column:
            after = F.get(keys, i + 1)
            return F.when(same_hash(key, after), F.struct(at(key).alias("a"), at(after).alias("b")))

        def equal(pair: Column) -> Column:
            same = [F.get(words, a) == F.get(words, b) for a, b in zip(window(pair["a"]), window(pair["b"]))]
            return pair.isNotNull() & same[0] & same[1] & same[2]

        pairs = F.filter(F.transform(keys, neighbours), equal)
        return F.size(F.array_distinct(F.flatten(F.transform(pairs, lambda pair: F.array(*window(pair["a"]), *window(pair["b"]))))))

    packed = F.transform(words, lambda word, i: window_hash(word, i).bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))
    paired = F.transform(words, lambda word, i: F.struct(window_hash(word, i).alias("hash"), i.alias("at")))
    # The last two words start no window; comparing words leaves their keys out.
    return (
        F.when(F.size(words) < 4, F.lit(0))
        .when(
            F.size(words) <= low,
            let(
                F.sort_array(packed),
                lambda keys: covered(
                    keys,
                    lambda a, b: F.shiftrightunsigned(a.bitwiseXOR(b), POSITION_BITS) == 0,
                    lambda key: key.bitwiseAND(F.lit(low)).cast("int"),
                ),
            ),
        )
        .otherwise(let(F.sort_array(paired), lambda keys: covered(keys, lambda a, b: a["hash"] == b["hash"], lambda key: key["at"])))
        .cast("long")
    )


def measure(text: Column) -> Column:
    """Struct of the ``MEASUREMENTS`` of ``text``, all ``bigint``."""

    def of(text: Column) -> Column:
        words = F.array_remove(F.split(text, WHITE_SPACE), "")
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return let(
            words,
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                (F.size(F.split(text, SYMBOL)) - 1).cast("long").alias("n_symbols"),
                let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                repeated_words(words).alias("n_repeat_words"),
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(F.split(text, r"\p{Lu}")) - 1).cast("long").alias("n_upper"),
            ),
        )

    return let(text_or_empty(text), of)


def failure_bits(measured: Column) -> Column:
    """One bit per rule of ``RULES``, set where the rule failed."""
    bits = F.lit(0).cast("long")
    for bit, failed in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(failed(measured), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return bits


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed_rules`` of every row of ``docs``.

    Needs ``doc_id`` and ``text``; other columns are ignored, whatever their names. Repeated rows
    stay repeated, a NULL ``doc_id`` stays NULL, and an empty table gives an empty ledger.
    """
    measured = docs.select("doc_id", measure(F.col("text")).alias("measured"))
    return measured.select("doc_id", "measured.*", failure_bits(F.col("measured")).alias("failed_rules"))


def passes(failed_rules: Column, policy: str = DEFAULT_POLICY) -> Column:
    """Whether a document with these failure bits satisfies ``policy``."""
    return failed_rules.bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """What each rule of ``policy`` contributes: documents it rejects, and those only it rejects.

    The ledger is first reduced to one row per combination of failures, of which there are at most
    two to the number of rules.
    """
    combinations = ledger.groupBy(
        F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))).alias("failed")
    ).agg(F.count("*").alias("documents"))
    names = list(RULES)
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy])))
    return (
        combinations.select("failed", "documents", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("documents")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("documents")).otherwise(0)).alias("rejected_only_by_it"),
        )
    )


def keep_good_documents(docs: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """The rows of ``docs`` that satisfy ``policy``, with all their columns."""
    return docs.filter(let(measure(F.col("text")), lambda measured: passes(failure_bits(measured), policy)))


def document_quality_rules(spark: SparkSession, data_dir: str, policy: str = DEFAULT_POLICY) -> DataFrame:
    """Measurements and verdicts for every document of ``data_dir``."""
    return rule_ledger(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *MEASUREMENTS[:5],
        (~passes(F.col("failed_rules"), "base")).alias("base_failed"),
        passes(F.col("failed_rules"), policy).alias("kept"),
        "failed_rules",
    )
