"""Batch jobs that score raw requests and web-form entries and write the responses."""

from functools import partial

from pyspark.sql import DataFrame

from rankcast.models.bundle import load_bundle
from rankcast.serving.requests import (
    build_responses,
    decode_and_deduplicate,
    rejected_requests,
)
from rankcast.serving.scoring import score_form_entries
from rankcast.session import run_concurrently
from rankcast.sources.storage import materialize, store


def screen_requests(requests: DataFrame, output: str) -> DataFrame:
    """Decode and deduplicate requests, write invalid ones to `<output>/rejected`, and return all decoded rows."""
    decoded = materialize(
        decode_and_deduplicate(requests.select("request_id", "payload"))
    )
    store(rejected_requests(decoded), f"{output}/rejected")
    return decoded


def score_request_log(requests: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Score requests with the saved model, writing to `<output>/responses` and `<output>/rejected`."""
    spark = requests.sparkSession
    steps = [
        partial(screen_requests, requests, output),
        partial(load_bundle, spark, model_folder),
    ]
    return store(
        build_responses(*run_concurrently(spark, steps)), f"{output}/responses"
    )


def score_form_log(entries: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Score web-form entries with the saved model, writing to `<output>/messages`."""
    return store(
        score_form_entries(entries, load_bundle(entries.sparkSession, model_folder)),
        f"{output}/messages",
    )
