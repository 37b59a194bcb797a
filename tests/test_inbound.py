from collections import defaultdict

import pytest

from stockwright.jobs.files import DEPENDENT_FILES, MASTER_FILES
from stockwright.session import temporary_settings
from stockwright.sources.inbound import (
    DELIVERY_FILES,
    PRODUCT_FILES,
    CapturedLines,
    InboundFolder,
)
from stockwright.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.rows import values, write_file


@pytest.fixture(scope="module")
def inbound_root(awkward, tmp_path_factory):
    """Write the captured edge-case lines to disk, including unrelated files and subfolders."""
    root = tmp_path_factory.mktemp("inbound")
    text_by_path = defaultdict(str)
    for line in awkward["inbound_file_lines"]:
        text_by_path[root / line["folder"] / line["file_name"]] += (
            line["line_text"] + "\n"
        )
    for path, text in text_by_path.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return root


@pytest.mark.parametrize(
    "layout",
    [DELIVERY_FILES, *MASTER_FILES, *DEPENDENT_FILES],
    ids=lambda layout: layout.folder,
)
def test_files_split_across_partitions_match_captured_lines(
    spark, inbound_root, awkward_dir, layout
):
    expected_df = CapturedLines(Warehouse(spark, awkward_dir)).records(layout)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        actual_df = InboundFolder(spark, inbound_root).records(layout)
    assert_same_rows(actual_df, expected_df)


def test_records_are_split_at_every_comma_and_left_untrimmed(spark, tmp_path):
    # Synthetic records, deliberately corrupted.
    records = [' P1,"a,b",,,,,,', "", "header", "P2," + "x" * 51 + "," * 7]
    write_file(tmp_path / "products" / "a.csv", *records, ending="\r\n")
    records_df = InboundFolder(spark, tmp_path).records(PRODUCT_FILES)
    assert values(
        records_df, "line_no", "product_id", "category", "fits_layout", "well_formed"
    ) == [
        (2, " P1", 'b"', True, True),
        (4, "header", None, False, False),
        (5, "P2", None, True, False),
    ]


def test_reads_files_with_custom_encoding(spark, tmp_path):
    (tmp_path / "products").mkdir()
    (tmp_path / "products" / "a.csv").write_bytes(
        "header\nP1,Düse – 5 €".encode("cp1252")
    )
    records_df = InboundFolder(spark, tmp_path, "windows-1252").records(PRODUCT_FILES)
    assert values(records_df, "product_name") == ["Düse – 5 €"]


def test_empty_folder_returns_no_records_and_missing_folder_raises(spark, tmp_path):
    (tmp_path / "deliveries").mkdir()
    inbound = InboundFolder(spark, tmp_path)
    assert inbound.records(DELIVERY_FILES).isEmpty()
    with pytest.raises(FileNotFoundError):
        inbound.records(PRODUCT_FILES)
