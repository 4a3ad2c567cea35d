"""Rate-limited calls to an external language model from Spark executors."""

import logging
import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.models.arrays import ddl_to_arrow_schema
from barflow.operators.frames import with_columns
from barflow.session import new_scratch_path
from barflow.settings import HTTP_OK, HTTP_RATE_LIMITED, MAX_SCORER_ATTEMPTS
from barflow.sources import files
from barflow.sources.schemas import INPUT_SCHEMAS

log = logging.getLogger(__name__)

# A model is a callable that maps a prompt to response text. If it raises, the exception's ``code`` or
# ``status_code`` is used as the HTTP status. Each task creates its own model by calling a factory.
LanguageModel = Callable[[str], str]
ModelFactory = Callable[[], LanguageModel]


@dataclass(frozen=True)
class CallLimits:
    """Rate limit, retry and commit settings for language model requests.

    ``requests_per_second`` is a cluster-wide limit, divided among ``connections`` tasks. After the n-th
    failed attempt for a date, all requests back off for n times ``retry_seconds``. Responses are committed
    roughly every ``prompts_per_commit`` prompts, which bounds how many a killed job has to resend.
    """

    requests_per_second: float = 10.0
    connections: int = 8
    attempts: int = MAX_SCORER_ATTEMPTS
    retry_seconds: float = 1.0
    prompts_per_commit: int = 50_000


def iter_prompt_batches(prompts: DataFrame, limits: CallLimits) -> Iterator[DataFrame]:
    """Yield the prompts in batches of about ``prompts_per_commit``, oldest dates first.

    The prompts are written once, partitioned by batch, so reading one batch never scans another.
    """
    spark = prompts.sparkSession
    requests = prompts.select("stock", "date", "prompt")
    num_batches = math.ceil(requests.count() / limits.prompts_per_commit)
    if not num_batches:
        return
    scratch_path = new_scratch_path(spark, "prompts")
    batched_df = with_columns(
        requests.repartitionByRange(num_batches, "date", "stock"),
        portion="lpad(spark_partition_id(), 9, '0')",
    )
    batched_df.write.partitionBy("portion").parquet(scratch_path)
    for path in files.glob_paths(spark, f"{scratch_path}/portion=*"):
        yield spark.read.schema(requests.schema).parquet(path)


def send_prompts(
    prompts: DataFrame, model_factory: ModelFactory, limits: CallLimits
) -> DataFrame:
    """Send each prompt once, oldest date first, and return scorer replies with the prompt's ``attempt`` number.

    A task stops sending once it is rate limited. Every action on the result calls the model
    again, so write it out before using it.
    """
    ddl = f"{INPUT_SCHEMAS['scorer_replies']}, attempt int"
    schema = ddl_to_arrow_schema(ddl)
    interval = limits.connections / limits.requests_per_second

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_factory()
        next_call_time = time.monotonic()
        rate_limited = False
        for batch in batches:
            replies = []
            for request in batch.to_pylist():
                if rate_limited:
                    break
                if (wait_seconds := next_call_time - time.monotonic()) > 0:
                    time.sleep(wait_seconds)
                next_call_time = time.monotonic() + interval
                status, response = _call_model(model, request["prompt"])
                replies.append(
                    request
                    | {
                        "ingest_seq": time.time_ns(),
                        "status": status,
                        "response": response,
                    }
                )
                rate_limited = status == HTTP_RATE_LIMITED
            yield pa.RecordBatch.from_pylist(replies, schema)

    partitioned_df = prompts.select("stock", "date", "prompt", "attempt").repartition(
        limits.connections, "stock", "date"
    )
    return partitioned_df.sortWithinPartitions("date", "stock").mapInArrow(
        send_partition, ddl
    )


def _call_model(model: LanguageModel, prompt: str) -> tuple[int | None, str | None]:
    try:
        return HTTP_OK, model(prompt)
    except Exception as error:
        # Treat any client exception as a single failed attempt so that it does not fail the other prompts.
        log.warning("The language model failed: %r", error)
        status = getattr(error, "status_code", None) or getattr(error, "code", None)
        return status if isinstance(status, int) else None, None
