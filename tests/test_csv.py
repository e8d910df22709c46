"""Tests for lossless CSV ingestion into the bronze layer."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from larder.errors import InputError
from larder.layers import bronze
from larder.session import default_settings
from larder.sources.csv import read_csv, write_csv
from tests.support import to_multiset, frame

# Synthetic values that CSV readers tend to trim, unescape, skip or misinterpret.
EDGE_CASE_VALUES = [
    *(None, "", " ", " padded ", "08", "7.0", "null", "NaN", "#comment", "\\N", "id"),
    *('"', '""', 'say "hi"', "a,b", "\\", 'ends in \\"', "ends in \\", "\t", "é😀"),
    *(
        "two\nlines",
        "carriage\rreturn",
        "both\r\nends",
        "\n",
        "\n\n",
        "\ufeff",
        "x" * 50_000,
    ),
]
VALUE_STRATEGY = st.none() | st.text(st.sampled_from("a,\"\\ \t\n\r#é'\0"), max_size=6)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(VALUE_STRATEGY, VALUE_STRATEGY), min_size=30, max_size=60))
@example([(first, second) for first in EDGE_CASE_VALUES for second in EDGE_CASE_VALUES])
def test_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "rows")
    write_csv(frame(spark, "id string, label string", rows), path)
    assert to_multiset(read_csv(spark, path)) == to_multiset(
        [value or None for value in row] for row in rows
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    rows = [(str(number), f'a,"{number}"') for number in range(2000)]
    path = str(tmp_path / "rows")
    write_csv(frame(spark, "id string, label string", rows).coalesce(1), path)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        loaded_df = read_csv(spark, path)
        assert loaded_df.selectExpr("spark_partition_id()").distinct().count() > 1
        assert to_multiset(loaded_df) == to_multiset(rows)


def test_reads_large_file_with_multiline_values(spark, tmp_path):
    rows = [(str(number), f"first\n{number},second") for number in range(2000)]
    path = str(tmp_path / "rows")
    write_csv(frame(spark, "id string, label string", rows).coalesce(1), path)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert (
            spark.read.text(path).selectExpr("spark_partition_id()").distinct().count()
            > 1
        )
        assert to_multiset(read_csv(spark, path)) == to_multiset(rows)


# Synthetic file contents and their expected rows; None marks a malformed file.
@pytest.mark.parametrize("split_bytes", ["8", "128m"])
@pytest.mark.parametrize(
    ("content", "rows"),
    [
        (b"a,b\r\n1,x\r\n2,y\n\n3,z", [("1", "x"), ("2", "y"), ("3", "z")]),
        (b'a,b\n1,"x\r\na,b\n"\r\na,b\r\n', [("1", "x\r\na,b\n"), ("a", "b")]),
        (b"a,b\n1,x\n   \n", None),
        (b"a,b\n1,x,extra\n", None),
        (b'a,b\n12" pizza,x\n', None),
        (b'a,b,c\n5" pan,"x\ny",6" lid\n', None),
    ],
)
def test_read_result_is_independent_of_split_size(
    spark, tmp_path, content, rows, split_bytes
):
    (tmp_path / "rows.csv").write_bytes(content)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        if rows:
            assert to_multiset(read_csv(spark, str(tmp_path))) == to_multiset(rows)
        else:
            with pytest.raises(Exception, match="malformed CSV record in .*rows.csv"):
                read_csv(spark, str(tmp_path)).count()


def test_order_line_load_casts_integers_and_fails_on_invalid_values(
    warehouse, tmp_path
):
    path = tmp_path / "order_products_prior.csv"
    path.write_text("order_id,product_id,add_to_cart_order,reordered\n07,,-1,\n")
    bronze.load_csv(warehouse, str(tmp_path), bronze.LINE_SOURCE)
    path.write_text(path.read_text() + "8,9,1,yes\n")
    with pytest.raises(Exception, match="reordered is not a readable number: yes"):
        bronze.load_csv(warehouse, str(tmp_path), bronze.LINE_SOURCE)
    assert to_multiset(warehouse.read("bronze_order_products_prior")) == to_multiset(
        [("07", None, -1, None)]
    )


def test_load_maps_columns_by_header_and_overwrites_table(warehouse, tmp_path):
    (tmp_path / "aisles.csv").write_bytes(b'aisle,aisle_id\r\n"tea, loose",07\r\n,\r\n')
    for _ in range(2):
        bronze.load_csv(warehouse, str(tmp_path), "aisles")
    loaded_df = warehouse.read("bronze_aisles").select("aisle_id", "aisle")
    assert to_multiset(loaded_df) == to_multiset([("07", "tea, loose"), (None, None)])


def test_load_fails_on_missing_column(warehouse, tmp_path):
    (tmp_path / "aisles.csv").write_text("aisle_id,name\n1,tea\n")
    with pytest.raises(InputError, match=r"lacks the columns \['aisle'\]"):
        bronze.load_csv(warehouse, str(tmp_path), "aisles")


def test_read_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "first.csv").write_text("id,label\n1,tea\n")
    (tmp_path / "second.csv").write_text("label,id\ntea,1\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()
