"""The loss mask of formatted conversations, and output shards that follow the size of a corpus."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm import chat_format, source_mixing

TURNS = "conv_id long, turn long, role string, text string, formatted string"


def test_loss_text_is_read_through_the_mask(spark, monkeypatch):
    # Made-up turns with the template's own control strings.
    rows = [(1, 0, "user", "hi ### you"), (1, 1, "assistant", "a ### \\ </turn> é😀\n"), (1, 2, "user", ""),
            (1, 3, "assistant", ""), (1, 4, "assistant", "end"), (2, 0, "user", "alone")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    loss = "a ### \\ </turn> é😀\nend"
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    digests = lambda: {r.conv_id: (r.loss_chars, r.loss_sha256)
                       for r in chat_format.conversation_digests(turns).collect()}
    assert digests() == {1: (len(loss), sha(loss)), 2: (0, sha(""))}
    expand = chat_format.expand_examples
    monkeypatch.setattr(chat_format, "expand_examples", lambda df: expand(df).withColumn(
        "context_chars", F.col("context_chars") + 1))
    assert digests()[1] != (len(loss), sha(loss))


def test_no_conversations(spark):
    assert chat_format.conversation_digests(spark.createDataFrame([], TURNS)).count() == 0


def test_shards_stay_bounded(spark, monkeypatch):
    """Ten times the corpus gives more shards and blocks, not larger ones."""
    monkeypatch.setattr(source_mixing, "WORDS_PER_SHARD", 2_000)
    monkeypatch.setattr(source_mixing, "WORDS_PER_BLOCK", 500)
    largest = []
    for n in (2_000, 20_000):
        docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("five words in every text").alias("text"),
                                     F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
        mixed = source_mixing.mix_sources(docs).withColumn("part", F.spark_partition_id()).collect()
        words = Counter()
        for row in mixed:
            words[row.part] += 5
        assert sum(words.values()) in range(int(4.9 * n), int(5.1 * n))
        largest.append(max(words.values()))
    assert largest[1] < 2 * 2_000 and len(words) == 64
