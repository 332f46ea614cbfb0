import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from paystrata import schemas
from paystrata.plans import export, fact
from paystrata.quality.gates import CheckFailed
from paystrata.sources import synthetic
from paystrata.sources.database import SETTINGS_PREFIX, Database
from paystrata.sources.messages import parse_messages
from paystrata.streaming.intake import UNREADABLE_RECORDS, ingest_files
from tests.example import payment, stage
from tests.rows import column, create_df, values

# Synthetic payloads, most of them deliberately malformed, mapped to the expected outcome and parsed values.
PAYLOAD_CASES = {
    '{"client_id":1,"merchant_id":"-2","extra":{"status":"x"}}': (
        "staged",
        dict(client_id=1, merchant_id=-2),
    ),
    ' {"client_id":9223372036854775807}\n': ("staged", dict(client_id=2**63 - 1)),
    '{"amount":1.005}': ("staged", dict(amount="1.01")),
    '{"amount":"-1.005"}': ("staged", dict(amount="-1.01")),
    '{"amount":1.00499999999999999999}': ("staged", dict(amount="1.00")),
    '{"amount":9999999999.994}': ("staged", dict(amount="9999999999.99")),
    '{"amount":null,"currency":"","status":" \\"a\\"\\n"}': (
        "staged",
        dict(currency="", status=' "a"\n'),
    ),
    '{"tx_ts":"2026-03-08T02:30:00.5"}': (
        "staged",
        dict(tx_ts="2026-03-08 02:30:00.500000"),
    ),
    '{"amount":12345678.1234567890123456789012345678901234}': (
        "staged",
        dict(amount="12345678.12"),
    ),
    '{"currency":1.50,"status":"a:1,\\\\","extra":[1e999, -0 ]}': (
        "staged",
        dict(currency="1.50", status="a:1,\\"),
    ),
    "{}": ("staged", {}),
    **dict.fromkeys(
        [
            '{"client_id":9223372036854775808}',
            '{"client_id":5.0}',
            '{"client_id":" 5"}',
            '{"client_id":"5\\n"}',
            '{"client_id":true}',
            '{"merchant_id":[1],"status":"success"}',
            '{"amount":9999999999.995}',
            '{"amount":""}',
            '{"amount":"1e3"}',
            '{"amount":1e3}',
            '{"amount":1e7}',
            '{"amount":"NaN"}',
            '{"tx_ts":"2026-02-30T10:00:00"}',
            '{"tx_ts":"2026-02-03T24:00:00"}',
            '{"tx_ts":"2026-02-03T10:00:60"}',
            '{"tx_ts":"2026-02-03 10:00:00"}',
            '{"tx_ts":"2026-02-03T10:00:00Z"}',
            '{"tx_ts":"2026-02-03T10:00:00.1234567"}',
        ],
        ("bad_value", {}),
    ),
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "5",
            "[]",
            "[{}]",
            '{"amount":1',
            "{} x",
            "{}{}",
            "{},{}",
            "{},{}]",
            "{'a':1}",
            '{"a":NaN}',
        ],
        ("bad_json", {}),
    ),
    **dict.fromkeys(
        ["{1:2}", '{"amount":01}', '{"amount":1.}', '{"amount":+1}', '{"amount":1 2}'],
        ("bad_json", {}),
    ),
}


def test_messages_are_parsed_strictly(spark):
    parsed_df = parse_messages(create_df(spark, "payload string", zip(PAYLOAD_CASES)))
    actual = {
        payload: (
            outcome,
            {
                name: value
                for name, value in zip(schemas.PAYMENT, fields)
                if value is not None
            },
        )
        for payload, outcome, *fields in values(parsed_df)
    }
    assert actual == PAYLOAD_CASES


def test_csv_ingestion_quarantines_malformed_records_and_is_idempotent(
    warehouse, tmp_path
):
    batch_dir = tmp_path / "landing" / "2026-10-11"
    batch_dir.mkdir(parents=True)
    # The last two records are deliberately malformed.
    records = [
        "batch_ts,client_id,merchant_id,amount,currency,status,tx_ts",
        '2026-10-11T01:00:00,1,,10.50,"","two ""lines""\n, padded ",2026-10-11 00:15:00.000001',
        "2026-10-11T01:00:00,one,2,10.50,RUB,success,",
        "2026-10-11T01:00:00,1",
    ]
    (batch_dir / "batch.csv").write_text("\n".join(records))
    for _ in range(2):
        ingest_files(warehouse, str(batch_dir.parent))
    assert values(warehouse.staging.read(), "tx_id", *schemas.PAYMENT) == [
        (
            1,
            1,
            None,
            "10.50",
            "",
            'two "lines"\n, padded ',
            "2026-10-11 00:15:00.000001",
        )
    ]
    quarantined = values(
        warehouse.table(UNREADABLE_RECORDS).read(), "unreadable_record", "source_file"
    )
    assert [(text.strip(), file.rpartition("/")[2]) for text, file in quarantined] == [
        (record, "batch.csv") for record in sorted(records[2:])
    ]


def test_csv_ingestion_loads_crlf_files_and_quarantines_file_with_swapped_columns(
    warehouse, tmp_path
):
    header = "batch_ts,client_id,merchant_id,amount,currency,status,tx_ts"
    landing_dir = tmp_path / "landing"
    files = {
        "lf.csv": f'{header}\n,1,,,,"a\r\nb",\n',
        "crlf.csv": f"\ufeff{header}\r\n,2,,,,ok,2026-10-11T00:15:00\r\n,3,,,,,\r\n",
        "swapped.csv": "batch_ts,merchant_id,client_id,amount,currency,status,tx_ts\n,4,5,,,,\n",
    }
    landing_dir.mkdir()
    for name, text in files.items():
        (landing_dir / name).write_bytes(text.encode())
    ingest_files(warehouse, str(landing_dir))
    staged = values(warehouse.staging.read(), "client_id", "status", "tx_ts")
    assert staged == [
        (1, "a\r\nb", None),
        (2, "ok", "2026-10-11 00:15:00"),
        (3, None, None),
    ]
    ((file, reason),) = values(
        warehouse.table(UNREADABLE_RECORDS).read(), "source_file", "reason"
    )
    assert (file.rpartition("/")[2], reason) == ("swapped.csv", "foreign_header")


@pytest.fixture
def database(spark, tmp_path) -> Database:
    """Create an in-memory Derby database with empty source tables in the Spark driver JVM."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for table in ("transactions_raw", "dim_client", "dim_merchant"):
        columns = (
            schemas.INPUTS[table].toDDL().replace("STRING", "CLOB").replace("_NTZ", "")
        )
        connection.createStatement().execute(f"CREATE TABLE {table} ({columns})")
    connection.close()
    spark.conf.set(f"{SETTINGS_PREFIX}.source.url", url)
    return Database.from_settings(spark, "source")


@pytest.mark.parametrize("kind", ["database", "path"])
def test_export_resumes_from_target_watermark_and_reconciles_counts(
    spark, loaded_example, database, tmp_path, kind
):
    def run_export(**options) -> tuple:
        return tuple(
            export.run_export(loaded_example, kind, **options).figures.values()
        )

    spark.conf.set(
        f"{export.SETTINGS_PREFIX}.{kind}.{kind}",
        "source" if kind == "database" else str(tmp_path / "out"),
    )
    assert [run_export(), run_export()] == [(0, 8, 8, 8), (9, 0, 8, 8)]
    stage(loaded_example, payment(10, currency=None), payment(11))
    fact.load_new_facts(loaded_example, loaded_example.staging.read())
    with pytest.raises(CheckFailed, match="fact_rows=10, target_rows=9"):
        run_export()
    assert run_export(strict=False) == (11, 0, 10, 9)


def test_database_append_is_atomic(spark, database):
    merchants = create_df(
        spark, "dim_merchant", [(1, "Магазин 1", None), (2, None, "Кафе")]
    )
    with pytest.raises(RuntimeError, match="4 rows have 2 keys"):
        database.append_at_once(
            "dim_merchant", merchants.union(merchants), "merchant_id"
        )
    assert (
        database.append_at_once(
            "dim_merchant",
            merchants.select(*reversed(merchants.columns)),
            "merchant_id",
        )
        == 2
    )
    assert values(database.read_above("dim_merchant", "merchant_id", 0, 9)) == values(
        merchants
    )


def test_unconfigured_database_raises_key_error(spark):
    with pytest.raises(KeyError, match="elsewhere.url"):
        Database.from_settings(spark, "elsewhere")


def test_generated_payments_match_expected_distributions(spark):
    payments = synthetic.generate_payments(
        spark, datetime(2026, 3, 8, 3), rows=100_000, clients=50, merchants=5
    )
    bounds = [
        agg_func(name)
        for name in ("client_id", "merchant_id", "tx_ts")
        for agg_func in (F.min, F.max)
    ]
    assert values(payments.agg(*bounds)) == [
        (1, 50, 1, 5, "2026-03-08 02:01:00", "2026-03-08 03:00:00")
    ]
    expected = {
        "currency = 'RUB'": 0.6,
        "currency = 'USD'": 0.2,
        "status = 'declined'": 0.03,
        "amount < 5005": 0.5,
        "amount BETWEEN 10 AND 10000": 1,
    }
    proportions = payments.selectExpr(
        *[f"avg(int({condition}))" for condition in expected]
    ).first()
    assert list(proportions) == pytest.approx(list(expected.values()), abs=0.006)


def test_generated_rows_depend_on_seed_and_batch_only(spark):
    def generate_amounts(session, hour: int, seed: int) -> list:
        return column(
            synthetic.generate_payments(session, datetime(2026, 1, 1, hour), 50, seed),
            "amount",
        )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    assert generate_amounts(spark, 1, 0) == generate_amounts(other_session, 1, 0)
    assert (
        generate_amounts(spark, 2, 0)
        != generate_amounts(spark, 1, 0)
        != generate_amounts(spark, 1, 1)
    )


def test_generated_dimensions_cover_expected_values(spark):
    clients = synthetic.generate_client_exports(spark, 30_000)
    merchants = synthetic.generate_merchant_exports(spark)
    assert values(clients.agg(F.min("registered_at"), F.max("registered_at"))) == [
        ("2020-01-01", "2024-12-05")
    ]
    assert clients.select("city", "segment").distinct().count() == 15
    assert values(merchants, "merchant_id", "merchant_name")[-1] == (500, "Магазин 500")
    assert set(column(merchants, "category")) == set(synthetic.CATEGORIES)
