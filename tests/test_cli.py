"""End-to-end CLI tests, from loading dump files to generating reports."""

from datetime import date

from shelfscope.cli import main
from shelfscope.schema import STORE_TABLES
from shelfscope.sources.database import Database
from tests.sample_dump import SAMPLE_DUMP, write_dumps
from tests.support import write_catalogue


def test_validate_fails_on_malformed_dump(spark, tmp_path, capsys):
    assert main(["validate", write_dumps(tmp_path, broken="Id: 1")], spark) == 1
    assert "bad_asin" in capsys.readouterr().out


def test_load_query_delete_publish_and_report(spark, tmp_path, capsys):
    def run_cli(*args):
        assert main(list(map(str, args)), spark) == 0
        return capsys.readouterr().out

    store = tmp_path / "store"
    requests = tmp_path / "gone.csv"
    url = Database.embedded(spark).url
    requests.write_text("entity,entity_key\nproduct,X2\n")
    run_cli("create", store)
    dumps = write_dumps(tmp_path / "in", sample=SAMPLE_DUMP)
    assert "reviews: 10 rows added" in run_cli("load", dumps, store)
    statement = "SELECT title FROM products WHERE asin = :asin"
    assert "Maps sub" in run_cli("sql", store, statement, "--param", "asin=X2")
    run_cli("delete", store, requests)
    run_cli("audit", store, tmp_path / "offenders")
    run_cli("publish", store, url)
    output = run_cli("report", url, tmp_path / "reports", "--asin", "X1")
    assert "Canção" in output
    assert "Maps sub" not in output
    assert len(list((tmp_path / "reports").iterdir())) == 7


def test_bucket_load_moderate_and_withdraw(spark, tmp_path, capsys):
    def run_cli(*args):
        assert main(list(map(str, args)), spark) == 0
        return capsys.readouterr().out.replace(" ", "")

    store = tmp_path / "store"
    queued = [(1, "X1", "new", date(2025, 1, 1), 4)]
    queue = f"{write_catalogue(tmp_path / 'data', queued_reviews=queued)}/queued_reviews.parquet"
    run_cli("create", store)
    run_cli("bucket", store, 2)
    run_cli(
        "load",
        write_dumps(tmp_path / "in", sample=SAMPLE_DUMP),
        store,
        "--load-id",
        "monday",
    )
    assert "|published|1|" in run_cli("moderate", store, queue)
    assert "|11|" in run_cli(
        "sql", store, "SELECT count(*) FROM reviews JOIN products USING (asin)"
    )
    assert "|removed|5|" in run_cli("withdraw", store, "monday")
    for table in STORE_TABLES:
        expected_count = int(table.name == "customers")
        assert f"|{expected_count}|" in run_cli(
            "sql", store, f"SELECT count(*) FROM {table.name}"
        )
