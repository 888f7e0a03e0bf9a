"""Tests for writing a table of lines to dump files."""

from shelfscope.plans import sizing
from shelfscope.sources.dump_files import write_dump_files
from tests.shuffles import recorded
from tests.support import make_catalogue


def test_lines_are_shuffled_to_file_writer_in_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 200)
    texts = ["\ufeffmarked", None, "", *(f"line {i}" for i in range(996))]
    lines = [("a.txt", line_no, text) for line_no, text in enumerate(texts, 1)]
    lines_df = make_catalogue(spark, dump_lines=[lines[-1], *lines[::-1]])["dump_lines"]
    with recorded(spark) as metrics:
        write_dump_files(lines_df, str(tmp_path))
    (part_file,) = tmp_path.glob("*/*/part-*")
    expected = "\ufeff" + "".join(f"{text or ''}\n" for text in [*texts, texts[-1]])
    assert part_file.read_bytes().decode() == expected
    writer_shuffle = metrics.shuffles[0]
    assert writer_shuffle.rows < 10 and writer_shuffle.tasks == 5
