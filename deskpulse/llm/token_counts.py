"""Token totals for every context limit, from an exact histogram of lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.common import stored

# Lengths that share a block are summed in one task, and then the blocks.
BLOCK = 1024


def length_histogram(docs: DataFrame, length) -> DataFrame:
    """The number of rows of each length: tokens, documents.  Null lengths count as 0."""
    return docs.groupBy(F.coalesce(length, F.lit(0)).cast("long").alias("tokens")).agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length in the histogram would keep of the corpus as a context limit.

    For a limit of `tokens`: `documents` of just that length; `longer`, those
    that it cuts; `share_whole`, the share that it doesn't cut, so the smallest
    limit with a share of q is the q-quantile of lengths; `tokens_whole`, the tokens of uncut documents;
    `tokens_kept`, all tokens if the others are cut to the limit;
    `tokens_total`.  Between two listed lengths the lower one's columns hold,
    and tokens_kept rises by `longer` for each token more.  An empty histogram gives no rows.
    """
    histogram = stored(histogram)
    sums = lambda docs, tokens: (F.sum(docs), F.sum(tokens))
    block = F.floor(F.col("tokens") / BLOCK)
    blocks = histogram.groupBy(block.alias("of")).agg(
        F.sum("documents").alias("docs"), F.sum(F.col("documents") * F.col("tokens")).alias("size"))
    # One row for every 1,024 tokens of the longest document.
    later = Window.orderBy("of").rowsBetween(1, Window.unboundedFollowing)
    docs, size = sums("docs", "size")
    whole = Window.partitionBy()
    blocks = blocks.select("of", docs.over(whole).alias("all_docs"), size.over(whole).alias("tokens_total"),
                           F.coalesce(docs.over(later), F.lit(0)).alias("docs_later"),
                           F.coalesce(size.over(later), F.lit(0)).alias("size_later"))
    above = Window.partitionBy("of").orderBy("tokens").rowsBetween(1, Window.unboundedFollowing)
    docs, size = sums("documents", F.col("documents") * F.col("tokens"))
    suffix = histogram.join(blocks, block == F.col("of")).select(
        "tokens", "documents", "all_docs", "tokens_total",
        (F.coalesce(docs.over(above), F.lit(0)) + F.col("docs_later")).alias("longer"),
        (F.coalesce(size.over(above), F.lit(0)) + F.col("size_later")).alias("size_longer"))
    return suffix.select(
        "tokens", "documents", "longer", (1 - F.col("longer") / F.col("all_docs")).alias("share_whole"),
        (F.col("tokens_total") - F.col("size_longer")).alias("tokens_whole"),
        (F.col("tokens_total") - F.col("size_longer") + F.col("longer") * F.col("tokens")).alias("tokens_kept"),
        "tokens_total")
