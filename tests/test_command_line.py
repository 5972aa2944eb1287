import subprocess
import sys
import uuid
from pathlib import Path

import pytest

from starloom.__main__ import main
from starloom.jobs import JOBS
from starloom.plans.warehouse import Warehouse
from tests.shops import make_article, make_customer, extend_tiny_dataset, make_zip
from tests.support import rows_of, write_inputs

# Synthetic feed files for the test archive.
ARCHIVE_MEMBERS = {
    "transactions.csv": b"a,b,c,d,e\n2019-03-01,c1,0108,4.995,2\n2019-03-01,c2,0108,1,2\n",
    "customers.csv": b"a,b,c,d,e,f,g\nc1,1.0,,,,24.0,b\n",
    "articles.csv": b"," * 24
    + b"\n0108,,,,,Tr\xf6jor"
    + b"," * 19
    + b'"soft,\nwarm"\n',
    "open-meteo.csv": b"a,b\n2019-03-01,71\n",
}


@pytest.fixture
def load(spark, tmp_path):
    namespace = f"shop_{uuid.uuid4().hex}"

    def run_load(members: dict[str, bytes]) -> tuple[int, Warehouse]:
        archive = tmp_path / f"{uuid.uuid4().hex}.zip"
        archive.write_bytes(make_zip(*members.items()))
        exit_code = main(
            ["load", "--zip", str(archive), "--namespace", namespace, "--strict"]
        )
        return exit_code, Warehouse(spark, namespace)

    return run_load


def test_loads_archive_and_writes_report(spark, load, tmp_path, capsys):
    exit_code, warehouse = load(ARCHIVE_MEMBERS)
    assert exit_code == 0 and "fact_sales rows" in capsys.readouterr().out
    assert warehouse.read("stg_transactions").count() == 2
    output = str(tmp_path / "report")
    assert (
        main(["run", "region_monthly_sales", warehouse.location, "--output", output])
        == 0
    )
    assert rows_of(spark.read.parquet(output)) == [("Tröjor", 3, 5)]


@pytest.mark.parametrize(
    ("members", "complaint"),
    [
        (dict(list(ARCHIVE_MEMBERS.items())[:3]), "the weather feed is missing"),
        (
            ARCHIVE_MEMBERS | {"open-meteo.csv": b"a,b\n2019-03-01,1\n2019-03-01,2"},
            "day_repeated: 1",
        ),
        (
            ARCHIVE_MEMBERS | {"articles.csv": ARCHIVE_MEMBERS["articles.csv"][:-2]},
            "articles.csv does not fit",
        ),
    ],
)
def test_rejected_archive_publishes_nothing(load, capsys, members, complaint):
    exit_code, warehouse = load(members)
    assert (exit_code, warehouse.release) == (1, 0)
    assert complaint in capsys.readouterr().err


def test_missing_archive_is_reported(spark, tmp_path, capsys):
    assert main(["load", "--zip", str(tmp_path / "absent.zip")]) == 1
    assert "absent.zip" in capsys.readouterr().err


# Both archives are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "content", [b"nope", make_zip(*ARCHIVE_MEMBERS.items())[:-30]], ids=["junk", "cut"]
)
def test_corrupt_archive_is_reported(spark, tmp_path, capsys, content):
    (tmp_path / "damaged.zip").write_bytes(content)
    assert main(["load", "--zip", str(tmp_path / "damaged.zip")]) == 1
    assert "not a readable archive" in capsys.readouterr().err


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_warehouse_updates_persist_across_processes(spark, tmp_path):
    updates = {
        "article_updates": [make_article(9, "Sock")],
        "customer_updates": [
            make_customer("c7", 70.0) | {"update_id": 1, "sent_at": "2020-01-02"}
        ],
        "late_transactions": [(1, "2020-01-05", "2019-02-02", "c7", 9, "7.25", 1)],
    }
    folder = write_inputs(tmp_path / "feeds", **extend_tiny_dataset(**updates))
    target = str(tmp_path / "shop")
    warehouse_args = ["--namespace", f"shop_{uuid.uuid4().hex}", "--location", target]
    assert main(["load", "--staged", folder, *warehouse_args]) == 0
    for job in (
        "article_insert_if_absent",
        "customer_upsert",
        "fact_append_late_sales",
    ):
        assert main(["run", job, folder, "--target", target]) == 0

    script = tmp_path / "late.sql"
    script.write_text(
        "SELECT concat_ws('/', fact_id, age_range, product_type_name, price) FROM fact_sales"
        " JOIN dim_customer USING (customer_id) JOIN dim_article USING (article_id);"
    )
    command = [sys.executable, "-m", "starloom", "sql", str(script), *warehouse_args]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=300
    )
    assert b"7/65+/Sock/7.25" in result.stdout


def test_read_only_job_rejects_target_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "season_pivot", "anywhere", "--target", "elsewhere"])
    assert "takes no --target" in capsys.readouterr().err
