"""Quality rules whose cutoffs come with a guarantee on false rejections.

Each rule compares one signal of a text (symbols per word, upper-case words,
repeated words, repeated lines) with a cutoff.  Labelled documents serve as
holdout: per stratum (language) and rule, cutoffs are tested from the loosest
to the strictest with an exact binomial bound on the share of good documents
that would be rejected, stopping at the first that fails.  The error
probability is divided among all strata and rules, and the allowed share among
the rules of a stratum, so with the stated confidence no stratum loses more
than the allowed share of its good documents.  Of the cutoffs that pass, the
one that best separates good from bad is used; a stratum with too few labels
to prove anything gets no cutoff and only the fixed base rules apply.

Defined cases: a NULL text has no words and fails the base rules; a NULL or
unusual language belongs to the stratum "other"; a document labelled twice
counts as good if any label says so; labels without a document are ignored; an
empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from math import exp, lgamma, log, log1p

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.llm.common import lookup_table, materialize, read_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
MIN_WORDS = 50
MAX_FALSE_REJECTION = 0.04  # of a stratum's good documents, over all rules together
CONFIDENCE = 0.95
BINS = 50                   # candidate cutoffs: 1/50, 2/50, ... 1
GOOD_COST = 20              # bad documents that one wrongly rejected good one outweighs
RULES = ("symbols", "upper_case", "repeated_words", "repeated_lines")
SIGNALS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper_words long, n_lines long"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    count, covered, upto = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered += i + 3 - max(i, upto)
            upto = i + 3
    return covered


def text_signals(text: str) -> tuple[int, ...]:
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), sum(map(bytes.isupper, words)), len(lines))


def signals(text: Column) -> Column:
    """The counts of ``text_signals`` as a struct column."""
    @F.pandas_udf(SIGNALS)
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_signals(t) for t in texts], columns=[c.split()[0] for c in SIGNALS.split(", ")])

    return measured(F.coalesce(text, F.lit("")))


def stratum(lang: Column) -> Column:
    """Language codes of two or three letters are strata of their own, so their number is bounded."""
    return F.when(lang.rlike("^[a-z]{2,3}$"), lang).otherwise("other")


def rule_bins(s: Column) -> Column:
    """Per rule the number of candidate cutoffs that the text's signal reaches, 0 to BINS."""
    per = lambda n, of: F.least(F.lit(BINS), F.floor(BINS * n / F.greatest(of, F.lit(1)))).cast("int")
    words = s["n_words"]
    return F.array(per(s["n_symbols"], words), per(s["n_upper_words"], words),
                   per(s["n_repeat_words"], words), per(s["n_dup_lines"], s["n_lines"]))


def base_failed(s: Column) -> Column:
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Exact probability of at most k successes in n trials."""
    term = lambda i: exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p))
    return min(1.0, sum(map(term, range(k + 1))))


def choose_cutoff(good: Counter, bad: Counter, max_share: float, error: float) -> int | None:
    """The best certified cutoff from counts of good and bad documents per bin; None if none is certified.

    A cutoff c rejects bins c and above.
    """
    n, rejected_good, rejected_bad, best = sum(good.values()), 0, 0, None
    for cutoff in range(BINS, 0, -1):
        rejected_good += good[cutoff]
        rejected_bad += bad[cutoff]
        if rejected_good > max_share * n or not n or binomial_cdf(rejected_good, n, max_share) > error:
            break
        gain = rejected_bad - GOOD_COST * rejected_good
        if gain > 0 and (best is None or gain > best[0]):
            best = (gain, cutoff)
    return best and best[1]


def choose_cutoffs(counts: Iterable[tuple[str, int, int, int, int]]) -> list[tuple[str, list[int | None]]]:
    """Cutoffs per stratum from rows (stratum, rule, bin, good, bad)."""
    good, bad, strata = defaultdict(Counter), defaultdict(Counter), set()
    for name, rule, position, n_good, n_bad in counts:
        good[name, rule][position] += n_good
        bad[name, rule][position] += n_bad
        strata.add(name)
    error = (1 - CONFIDENCE) / max(1, len(strata) * len(RULES))
    return [(name, [choose_cutoff(good[name, r], bad[name, r], MAX_FALSE_REJECTION / len(RULES), error)
                    for r in range(len(RULES))]) for name in sorted(strata)]


def certified_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Table (stratum, cutoffs) from documents (doc_id, stratum, bins) and labels (doc_id, quality)."""
    label = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = (measured.join(label, "doc_id").select("stratum", "quality", F.posexplode("bins").alias("rule", "bin"))
              .groupBy("stratum", "rule", "bin")
              .agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)))
    return lookup_table(measured.sparkSession, choose_cutoffs(map(tuple, counts.collect())),
                        "stratum string, cutoffs array<int>")


def rejected_by(bins: Column, cutoffs: Column) -> Column:
    """Names of the rules whose cutoff a text reaches."""
    hit = F.transform(F.array(*map(F.lit, RULES)), lambda name, i: F.when(F.get(bins, i) >= F.get(cutoffs, i), name))
    return F.array_compact(hit)


def measure(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", stratum(F.col("lang")).alias("stratum"), signals(F.col("text")).alias("s")).select(
        "*", rule_bins(F.col("s")).alias("bins"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add base_failed, rejected_by and kept to measured documents."""
    joined = measured.join(cutoffs, "stratum", "left")
    return joined.withColumn("base_failed", base_failed(F.col("s"))).withColumn(
        "rejected_by", F.coalesce(rejected_by(F.col("bins"), F.col("cutoffs")), F.array().cast("array<string>"))
    ).withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base rules and the certified rules."""
    cutoffs = certified_cutoffs(measure(docs), labels)
    s = signals(F.col("record.text"))
    measured = docs.select(F.struct("*").alias("record")).select(
        "record", stratum(F.col("record.lang")).alias("stratum"), s.alias("s")).select(
        "*", rule_bins(F.col("s")).alias("bins"))
    return judge(measured, cutoffs).where("kept").select("record.*")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Signals and verdict of every document."""
    measured = materialize(measure(read_table(spark, root, "documents")))
    judged = judge(measured, certified_cutoffs(measured, read_table(spark, root, "labels")))
    return judged.select("doc_id", "s.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines", "s.n_repeat_words",
                         "base_failed", "kept", "rejected_by")
