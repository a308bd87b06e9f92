"""A streamed table keeps its rows while its files are merged, wherever a write stops."""

import pytest

from paylens.streaming.batch_table import BatchTable, reads_around_compaction

COLUMNS = ("id", "0.1D as payment_value")


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path), spark.range(1).selectExpr(*COLUMNS).schema)


def batch(spark, number):
    """Ten rows in two files."""
    return spark.range(number * 10, number * 10 + 10, numPartitions=2).selectExpr(*COLUMNS)


def ids(rows):
    return sorted(r["id"] for r in rows.collect())


def test_readers_see_every_row_once_at_any_time(spark, table):
    assert ids(table.read()) == []
    for number in range(7):
        table.append(batch(spark, number), number)
        assert ids(table.read()) == list(range(number * 10 + 10))
    reader = table.read()
    assert {tuple(r) for r in reads_around_compaction(table).collect()} == {
        ("before", 70, 7.0, 14), ("during", 70, 7.0, 14), ("after", 70, 7.0, 1)}
    assert ids(table.read()) == ids(reader) == list(range(70))

    for number in range(7, 10):
        table.append(batch(spark, number), number)
    table.append(batch(spark, 3), 3)
    assert len(table.folders()) == 4 and ids(table.read()) == list(range(100))
    table.compact(rows_per_file=15)
    assert ids(table.read()) == list(range(100))
    assert [len(table.read([folder]).inputFiles()) for folder in table.folders()] == [1, 2]
    assert len(table.replaced()) == 10


@pytest.mark.parametrize("step", ["append", "compact"])
def test_a_write_stopped_before_its_mark_is_done_again(spark, table, monkeypatch, step):
    def stop(*_):
        raise InterruptedError

    table.append(batch(spark, 0), 0)
    table.append(batch(spark, 1), 1)
    with monkeypatch.context() as patch:
        patch.setattr(table, "_mark", stop)
        with pytest.raises(InterruptedError):
            table.compact() if step == "compact" else table.append(batch(spark, 2), 2)
    assert len(table.folders()) == 2 and ids(table.read()) == list(range(20))
    table.append(batch(spark, 2), 2)
    table.compact()
    assert len(table.folders()) == 1 and ids(table.read()) == list(range(30))


def test_an_empty_table_can_be_compacted(table):
    assert {tuple(r) for r in reads_around_compaction(table).collect()} == {
        (phase, 0, 0.0, 0) for phase in ("before", "during", "after")}
