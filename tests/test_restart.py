"""Restartable jobs: a stopped staged run resumes to the same rows; growth history only adds new prefixes."""

from tidewater.plans import epidemic, housing
from tidewater.session import work_dir


def test_growth_history_adds_only_new_prefixes(spark, sf0001):
    store = work_dir(spark, "growth-history-test")
    first = epidemic.update_growth_history(spark, sf0001, store)
    n = first.count()
    second = epidemic.update_growth_history(spark, sf0001, store)
    assert second.count() == n
    assert second.groupBy("level", "series_id", "end_day").count().where("count > 1").count() == 0


def test_geocoding_audit_accounts_for_every_card(spark, sf0001):
    from pyspark.sql import functions as F
    audit = housing.address_geocoding_audit(spark, sf0001).cache()
    cards = housing.listing_etl(spark, sf0001).where((F.col("address").isNotNull()) & (F.col("address") != ""))
    assert audit.count() == cards.count()
    kept = audit.where(F.col("drop_reason").isNull()).count()
    assert kept == housing.address_geocoding(spark, sf0001).count()


def test_listing_state_upsert_is_order_free_and_idempotent(spark, sf0001):
    from pyspark.sql import functions as F
    from tidewater.sources.tables import Tables
    cards = Tables(spark, sf0001).listings
    first, second = cards.where(F.col("card_id") % 2 == 0), cards.where(F.col("card_id") % 2 == 1)
    root = work_dir(spark, "listing-state-test")
    housing.upsert_listing_state(spark, second, root)
    housing.upsert_listing_state(spark, first, root)
    final = housing.upsert_listing_state(spark, first, root)  # a rerun over merged input
    batch = housing.listing_current_state(spark, sf0001)
    assert final.exceptAll(batch.select(*final.columns)).count() == 0
    assert batch.select(*final.columns).exceptAll(final).count() == 0
