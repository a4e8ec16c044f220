"""Lines that only seem to repeat an earlier one."""

from dimfold.llm import line_dedup


def test_words_of_equal_short_hash_are_different_words(spark):
    """65829 and 163198 have the same 32-bit hash; the order numbers are made up for this test."""
    rows = [(1, "order 65829"), (2, "order 163198"), (3, "order 65829")]
    got = line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, "order 65829"), (2, "order 163198"), (3, "")]
