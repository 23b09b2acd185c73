"""Streaming checkout jobs: serve offers for requests, and join shown offers to sales to track conversions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    shiftleft,
    shiftrightunsigned,
    unix_date,
    xxhash64,
)

from basketwise.operators.baskets import basket_lines
from basketwise.operators.offers import distinct_offers, match_lines, offered_products
from basketwise.operators.serving import CHECKOUT_OFFERS, OfferSource, checkout_lists
from basketwise.session import run_concurrently
from basketwise.sources.merged_table import MergeOnReadTable
from basketwise.sources.saved_models import load_factor_model, load_vectors
from basketwise.sources.scratch import materialize
from basketwise.sources.sorted_lookup import SortedLookup
from basketwise.streaming.running import (
    CATCH_UP,
    StreamSettings,
    read_stream,
    run_stream,
)

MEMBER_FIELDS = "basket_key bigint, sale_day date, shop_id bigint, contact_id bigint, product_id bigint"
SHOWN_SCHEMA = f"{MEMBER_FIELDS}, offer_id bigint, kind string, position int"
SOLD_SCHEMA = f"{MEMBER_FIELDS}, line_id bigint"


def stream_responses(
    spark: SparkSession,
    *,
    requests: str,
    recommender: str,
    vectors: str,
    target: str,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Respond to each request exactly once, with three customer-based and three product-based recommendations.

    requests: the input folder of checkout requests
    recommender: the saved customer recommender
    vectors: the saved product vectors
    target: the output table of responses
    """
    sources = OfferSource.for_both(
        load_factor_model(spark, recommender), load_vectors(spark, vectors)
    )
    run_concurrently(
        spark, (partial(source.search.prepare, CHECKOUT_OFFERS) for source in sources)
    )
    vector_lookups = [
        SortedLookup(source.subjects.toDF(source.key, "vector"), source.key)
        for source in sources
    ]
    responses = _response_table(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests = materialize(
            _filter_new_rows(batch_df.distinct(), responses, batch_id, ["request_id"]),
            spark,
        )
        vector_dfs = run_concurrently(
            spark, (partial(lookup.rows_for, new_requests) for lookup in vector_lookups)
        )
        batch_sources = [
            OfferSource(src.key, df, src.search)
            for src, df in zip(sources, vector_dfs, strict=True)
        ]
        responses.add(checkout_lists(new_requests, batch_sources), batch_id)

    stream = read_stream(spark, requests, "checkout_requests", settings).select(
        "request_id", "contact_id", "product_id"
    )
    run_stream(stream, process_batch, target, settings)
    return responses.read()


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read all responses from a table written by ``stream_responses``."""
    return _response_table(spark, path).read()


def stream_conversions(
    spark: SparkSession,
    *,
    offers: str,
    sales: str,
    target: str,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Join shown offers to the sales lines of the same basket, regardless of arrival order.

    offers: the input folder of the offer log
    sales: the input folder of sales
    target: the output table of matches, which also stores the state for both sides of the join
    """
    matches = _match_table(spark, target)
    offer_state = MergeOnReadTable(
        spark, f"{target}/offers", SHOWN_SCHEMA, ["basket_key"]
    )
    line_state = MergeOnReadTable(spark, f"{target}/lines", SOLD_SCHEMA, ["basket_key"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        offered = offered_products(
            distinct_offers(batch_df.filter(col("offer_id").isNotNull()))
        )
        offered = _filter_new_rows(
            _with_basket_key(offered), offer_state, batch_id, ["offer_id", "product_id"]
        )
        lines = _with_basket_key(batch_df.filter(col("line_id").isNotNull()))
        run_concurrently(
            spark,
            [
                partial(offer_state.add, offered, batch_id),
                partial(line_state.add, lines, batch_id),
            ],
        )

        # Each match is emitted once, in the batch where the second side of the join arrives.
        new_offers = offer_state.changes.read([batch_id])
        new_lines = line_state.changes.read([batch_id])
        new_matches = match_lines(new_offers, line_state.read_near(new_offers))
        if batch_id > 0:
            new_matches = new_matches.union(
                match_lines(
                    offer_state.read_near(new_lines, before=batch_id), new_lines
                )
            )
        matches.add(new_matches, batch_id)

    lines = basket_lines(read_stream(spark, sales, "receipt_lines", settings))
    stream = lines.unionByName(
        read_stream(spark, offers, "offer_log", settings), allowMissingColumns=True
    )
    run_stream(stream, process_batch, target, settings)
    return matches.read()


def read_conversions(spark: SparkSession, path: str) -> DataFrame:
    """Read all matches from a table written by ``stream_conversions``."""
    return _match_table(spark, path).read()


def _filter_new_rows(
    df: DataFrame, table: MergeOnReadTable, batch_id: int, keys: list[str]
) -> DataFrame:
    """Drop rows whose keys were already written by an earlier batch."""
    return (
        df.join(table.read_near(df, before=batch_id), keys, "left_anti")
        if batch_id > 0
        else df
    )


def _with_basket_key(df: DataFrame) -> DataFrame:
    """Add a sort key of day and basket hash, so lookups for late rows scan their basket rather than the whole day."""
    day_prefix = shiftleft(unix_date("sale_day").cast("bigint"), 32)
    return df.withColumn(
        "basket_key",
        day_prefix + shiftrightunsigned(xxhash64("shop_id", "contact_id"), 32),
    )


def _response_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    schema = (
        "request_id bigint, customer_offers array<bigint>, product_offers array<bigint>"
    )
    return MergeOnReadTable(spark, path, schema, ["request_id"])


def _match_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    schema = (
        "offer_id bigint, line_id bigint, kind string, product_id bigint, position int"
    )
    return MergeOnReadTable(spark, path, schema, ["offer_id", "line_id"])
