"""Merged stream tables hold the rows of the batch jobs, while the stream goes on and
after a merge that stopped."""

import os

import pytest
from pyspark.sql import functions as F

from crashlake.sources.tables import read_topic_archive
from crashlake.sources.warehouse import Warehouse
from crashlake.streaming import merging
from crashlake.streaming import star_stream as SS
from crashlake.streaming.sources import topic_files_stream

from .oracle import spark_rows
from .test_streaming import _batch_tables, _stage


class LostFolderError(Exception):
    pass


def test_merging_keeps_every_row_once(spark, odd_dir, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "warehouse"))
    source, checkpoint = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "checkpoint")
    topic = read_topic_archive(spark, odd_dir)
    expected = {n: t for n, t in _batch_tables(topic).items() if not n.startswith("mv_")}
    merger = merging.TableMerger(wh)

    def drain(chunks):
        _stage(topic, source, chunks, total=6)
        stream = topic_files_stream(spark, source, 1)
        SS.run_star_schema_stream(stream, wh, checkpoint, {"fact_incidents"}).awaitTermination()

    def stored():
        return {n: spark_rows(SS.stored(wh, n).select(*t.columns)) for n, t in expected.items()}

    drain([1, 2, 3])
    before = stored()
    merger.merge()
    assert stored() == before
    first = {r.folder for r in merging.merged_ranges(wh, "incidents")}
    assert len(first) == 1

    drain([4, 5, 6])
    before = stored()
    # The next merge stops when its first folder is written but not yet in use.
    write = wh.overwrite
    with pytest.MonkeyPatch.context() as patch:
        def write_and_stop(df, name, *args):
            write(df, name, *args)
            raise LostFolderError
        patch.setattr(wh, "overwrite", write_and_stop)
        with pytest.raises(LostFolderError):
            merger.merge()
    assert stored() == before
    merger.merge()
    merger.remove_superseded()
    assert stored() == before == {n: spark_rows(t) for n, t in expected.items()}
    assert not any(wh.exists(folder) for folder in first)
    files = merging.read_batches(wh, "incidents").select("batch_id", F.input_file_name().alias("file"))
    assert files.where("batch_id < 5").select("file").distinct().count() == 1
