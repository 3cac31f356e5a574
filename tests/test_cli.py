"""Tests for the CLI and its synthetic demo data generator."""

import pytest

from paylake.catalog import get_named_queries
from paylake.cli import main
from paylake.quality.queries import silver_counts
from paylake.session import using_settings
from paylake.sources import tables
from paylake.sources.demo import DemoData
from paylake.streaming.payments import FraudBands
from tests.compare import collect_sorted_tuples, collect_tuples
from tests.rows import at


@pytest.fixture(scope="module")
def demo_dir(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("demo"))
    main(
        [
            "demo",
            output_dir,
            "--payments",
            "20000",
            "--customers",
            "500",
            "--merchants",
            "50",
        ]
    )
    return output_dir


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())


def test_demo_data_depends_on_seed_not_partitioning(spark):
    def generate_payments(seed, num_partitions):
        with using_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(num_partitions)}
        ):
            return collect_sorted_tuples(
                DemoData(spark, payment_count=300, seed=seed).payments()
            )

    assert generate_payments(0, 1) == generate_payments(0, 7) != generate_payments(1, 7)


def test_demo_data_has_one_unmatched_merchant_by_default(spark):
    generator = DemoData(spark, merchant_count=10, payment_count=500)
    unmatched_df = generator.payments().join(
        generator.merchants(), "merchant_id", "left_anti"
    )
    assert set(collect_tuples(unmatched_df, "merchant_id")) == {("MER-000010",)}
