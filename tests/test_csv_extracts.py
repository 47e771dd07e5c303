"""CSV extract tests. All file contents are synthetic, and some are intentionally malformed."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tallyhouse.loading import branches
from tallyhouse.plans import csv_files
from tallyhouse.plans.inputs import Inputs
from tallyhouse.quality import profile
from tallyhouse.schema import RAW_SCHEMAS, TABLES
from tallyhouse.sources import csv_extracts, csv_lines, csv_records
from tallyhouse.sources.store import ParquetStore
from tests.support import to_multiset, column, create_df, to_tuples, write_landing

HEADER = ",".join(RAW_SCHEMAS["transactions"].names)


@pytest.fixture(params=["whole", "split"])
def file_size(request, configure):
    if request.param == "split":
        configure({"spark.sql.files.maxPartitionBytes": "500"})


def posting(number, amount="5.00", description="rent"):
    return f"{number},1,debit,{amount},USD,2026-01-01 00:00:00,{description},completed,R{number}"


def parse_transactions_csv(spark, directory, content):
    (directory / "transactions.csv").write_bytes(content)
    return csv_extracts.parse_extracts(spark, str(directory), tables=["transactions"])


@pytest.mark.usefixtures("file_size")
def test_parses_all_records_with_mixed_line_endings(spark, tmp_path):
    lines = [HEADER, *map(posting, range(100))]
    line_endings = ["\r\n"] * 3 + ["\n", "\n\n", "\r\n"] + ["\n"] * 94 + [""]
    content = "".join(
        line + ending for line, ending in zip(lines, line_endings, strict=True)
    )
    df = parse_transactions_csv(spark, tmp_path, content.encode()).complete()[
        "transactions"
    ]
    assert column(df, "reference_id") == [f"R{n}" for n in range(100)]


@pytest.mark.usefixtures("file_size")
def test_reports_corrupt_records_with_raw_text_and_keeps_valid_records(spark, tmp_path):
    corrupt = {
        2: (posting(2, description='"never closed'), "malformed", None),
        40: (posting(40, amount='"12,50"'), "unconvertible", "amount"),
        41: (posting(41, amount="10000000000000.00"), "unconvertible", "amount"),
        42: (posting(42, description="one, too many"), "malformed", None),
        43: (posting(43, description='5" disk'), "malformed", None),
        44: (posting("", amount="1e3"), "unconvertible", "amount,id"),
        90: (posting(90, description='"open to the end'), "malformed", None),
    }
    valid = {n: posting(n) for n in range(100) if n not in corrupt}
    valid |= {50: posting(50, amount=" 7.00"), 60: posting(60, description='"a\n\nb"')}
    lines = [valid[n] if n in valid else corrupt[n][0] for n in range(100)]
    extracts = parse_transactions_csv(
        spark, tmp_path, "\n".join([HEADER, *lines]).encode()
    )

    rows_by_id = {row.id: row for row in extracts.tables["transactions"].collect()}
    assert sorted(rows_by_id) == sorted(valid)
    assert (rows_by_id[50].amount, rows_by_id[60].description) == (
        Decimal("7.00"),
        "a\n\nb",
    )
    errors_df = extracts.unreadable.orderBy("line").select(
        "record_text", "fault", "failed_columns"
    )
    assert to_tuples(errors_df) == list(corrupt.values())
    with pytest.raises(
        ValueError, match=r"7 unreadable.*transactions\.csv, line 4: .*never"
    ):
        extracts.complete()


def test_cr_only_line_endings_raise_instead_of_parsing_as_empty(spark, tmp_path):
    with pytest.raises(PySparkException, match="CR alone"):
        parse_transactions_csv(
            spark, tmp_path, f"{HEADER},note\r{posting(1)},x\r".encode()
        )


def test_non_utf8_record_is_reported_as_malformed(spark, tmp_path):
    content = f"{HEADER}\n{posting(1, description='café')}".encode("latin-1")
    assert to_tuples(
        parse_transactions_csv(spark, tmp_path, content).unreadable.select("fault")
    ) == [("malformed",)]


def test_multiline_csv_file_is_read_in_parallel(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    rng, records = random.Random(1), []
    for _ in range(300):
        fields = [
            "".join(rng.choices('"\n\r,a', k=rng.randint(0, 4))) for _ in range(3)
        ]
        fields[0] += "long\n" * 150 * (rng.random() < 0.01)
        csv.writer(buffer := io.StringIO()).writerow(fields)
        records.append(buffer.getvalue().removesuffix("\r\n"))
    (tmp_path / "any.csv").write_bytes("\r\n".join(['"a","b","c"', *records]).encode())
    files = csv_lines.read_csv_files(spark, {"any": f"{tmp_path}/any.csv"})
    assert column(files.records, "record_text", order="record_id") == records
    assert to_tuples(files.headers.select("header")) == [("a,b,c",)]
    assert sum("csv-lines" in path for path in files.records.inputFiles()) > 20
    assert not any(path.endswith(".csv") for path in files.records.inputFiles())


def test_branch_load_assigns_an_outcome_to_every_record(spark, tmp_path):
    (tmp_path / "in/north").mkdir(parents=True)
    (tmp_path / "in/a.csv").write_text(
        "reference_id,amount,id\nR,5,7\nS,0,8\nT,x,9\n1,2\n"
    )
    (tmp_path / "in/b.csv").write_text("colour\nred\n")
    (tmp_path / "in/north/c.csv").write_bytes(
        b"id,amount,reference_id,till\r\n7,6, R,1\r\n"
    )
    store = ParquetStore(spark, f"{tmp_path}/store")
    for _ in range(2):
        records_df = branches.read_branch_files(spark, f"{tmp_path}/in")
        outcomes_df = branches.load_branch_records(
            records_df, store, f"{tmp_path}/aside", datetime(2026, 1, 1)
        )
    assert column(outcomes_df, "fate", order="record_id") == [
        *["loaded", "bad_amount", "unconvertible"],
        *["malformed", "malformed", "duplicate"],
    ]
    assert to_tuples(store.read("transactions").select("id", "amount", "currency")) == [
        (7, 5, "USD")
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/aside/records")
    assert column(quarantined_df, "record_text", order="record_id") == [
        "T,x,9",
        "1,2",
        "red",
    ]


def test_round_trip_preserves_extracts_except_empty_strings(
    spark, awkward_dir, tmp_path
):
    raw_bank = Inputs(spark, awkward_dir).raw_bank
    csv_extracts.write_extracts(raw_bank, str(tmp_path))
    for table, df in csv_extracts.read_extracts(spark, str(tmp_path)).items():
        assert df.dtypes == raw_bank[table].dtypes
        assert to_multiset(df) == to_multiset(raw_bank[table].replace("", None))


def test_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = ['"', '""', ' "a" ', "a\rb", "a\r\nb", "\n", "end\r", "#hash", "\\", '\\"']
    texts += ["null", "\\N", "\ufeffmark", "a\x00b", "x" * 100_000]
    rows = [
        {"id": n, "description": text, "reference_id": text}
        for n, text in enumerate(texts)
    ]
    source_df = create_df(spark, "raw_transactions", rows)
    csv_extracts.write_extract(source_df.coalesce(1), str(tmp_path), "transactions")
    assert to_multiset(
        csv_extracts.read_extract(spark, str(tmp_path), "transactions")
    ) == to_multiset(source_df)


def test_write_raises_if_extract_already_exists(spark, tmp_path):
    (tmp_path / "loans.csv").write_text("id\n1\n")
    with pytest.raises(PySparkException, match="already exists"):
        csv_extracts.write_extract(
            create_df(spark, "raw_loans", []), str(tmp_path), "loans"
        )


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_resolves_columns_by_name_and_defaults_missing_columns(
    spark, tmp_path, encoding
):
    (tmp_path / "customers.csv").write_bytes(
        "phone,branch,id,name,email,address,date_of_birth,status_code\r\n"
        '0123456,9,1,Ann,,"x ""q"", y",01/02/1990,\r\n'.encode(encoding)
    )
    now = datetime(2026, 5, 11, 8)
    row = csv_extracts.read_extract(spark, str(tmp_path), "customers", now).first()
    assert tuple(row) == (
        1,
        "Ann",
        None,
        "0123456",
        'x "q", y',
        "01/02/1990",
        None,
        now,
        False,
    )


def test_missing_required_columns_raise(spark, tmp_path):
    (tmp_path / "accounts.csv").write_text(
        "id,customer_id,account_number,account_type,status\n"
    )
    with pytest.raises(ValueError, match="lacks the columns balance, opened_date"):
        csv_extracts.read_extract(spark, str(tmp_path), "accounts")


def test_record_without_valid_id_raises(spark, tmp_path):
    header = ",".join(RAW_SCHEMAS["accounts"].names)
    (tmp_path / "accounts.csv").write_text(
        f"{header}\nN/A,1,A1,savings,5,USD,active,2024-01-01\n"
    )
    with pytest.raises(ValueError, match="unconvertible id"):
        csv_extracts.read_extract(spark, str(tmp_path), "accounts")


def test_infers_csv_column_types(spark, tmp_path):
    (tmp_path / "any.csv").write_text("phone,amount\n0123456,1.50\n")
    records_df = csv_lines.read_csv_files(spark, {"any": f"{tmp_path}/any.csv"}).records
    inferred_df = profile.infer_csv_types(records_df).select(
        "column_name", "inferred_type"
    )
    assert sorted(to_tuples(inferred_df)) == [("amount", "double"), ("phone", "bigint")]


def make_record(number, text, header="id,name", entity="customers"):
    return {
        "record_id": number,
        "entity": entity,
        "header": header,
        "record_text": text,
    }


def test_very_long_records_are_parsed_or_rejected_in_one_pass(spark):
    unterminated = '1,"' + 'a"",' * 200_000
    records_df = create_df(
        spark,
        "csv_records",
        [make_record(1, unterminated + '"'), make_record(2, unterminated)],
    )
    parsed_df = csv_records.scan_records(records_df, "customers")
    assert column(parsed_df, "name", order="record_id") == ['a",' * 200_000, None]


def test_apply_defaults_writes_all_schema_columns(spark, tmp_path):
    records = [
        make_record(1, "5", header="id", entity="accounts"),
        make_record(2, "6,", header="id,currency", entity="accounts"),
        make_record(3, '7,"', header="id,currency", entity="accounts"),
    ]
    data_dir = write_landing(tmp_path / "in", {"csv_records": records})
    csv_files.apply_defaults(spark, data_dir, target=f"{tmp_path}/out")
    outputs = {table: spark.read.parquet(f"{tmp_path}/out/{table}") for table in TABLES}
    for table, df in outputs.items():
        assert df.columns == ["record_id", *RAW_SCHEMAS[table].names]
    assert column(outputs["accounts"], "currency") == ["USD", None]
