"""Parse and validate the news scorer's free-text replies into numeric signals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barflow.functions import json_values
from barflow.functions.numbers import parse_decimal
from barflow.functions.series import Series
from barflow.operators.frames import (
    repartition_small_input,
    with_columns,
    with_columns_no_pushdown,
    first_by,
)
from barflow.operators.signals import SIGNAL_KEY
from barflow.settings import (
    HTTP_OK,
    HTTP_RATE_LIMITED,
    MAX_SCORER_ATTEMPTS,
    SIGNAL_FEATURES,
)


def normalise_replies(replies: DataFrame) -> DataFrame:
    """Upper-case ``stock`` in scorer replies to match the signal store."""
    return with_columns(replies, stock="upper(stock)")


def validate_distinct_replies(replies: DataFrame) -> DataFrame:
    """Validate replies with ``judge`` and deduplicate them. Only rejected replies keep their text in the shuffle."""
    return with_columns(
        judge(repartition_small_input(replies)),
        response="if(verdict = 'ok', null, response)",
    ).distinct()


def judge(replies: DataFrame, min_confidence: float = -1.0) -> DataFrame:
    """Validate each scorer reply, adding a ``verdict`` and four signal values that are null unless it is ``ok``.

    The text from the first ``{`` to the last ``}`` must be one strict JSON object, with all signal values in
    [-1, 1] and a confidence of at least ``min_confidence``. The stock and date always come from the
    request, regardless of the values in the reply.
    """
    df = with_columns(
        replies,
        payload=f"if(status = {HTTP_OK}, {_extract_json_object('response')}, null)",
    )
    df = with_columns(
        df, reply=json_values.parse_json_object("payload", ["stock", *SIGNAL_FEATURES])
    )
    df = with_columns(
        df, **{name: _parse_number(f"reply.{name}") for name in SIGNAL_FEATURES}
    )
    has_missing_field = " or ".join(
        json_values.is_missing_or_null(f"reply.{name}") for name in SIGNAL_FEATURES
    )
    df = with_columns_no_pushdown(
        df,
        numbers=f"struct({', '.join(SIGNAL_FEATURES)})",
        verdict=f"""case
            when not status <=> {HTTP_OK} or response is null then 'no_reply'
            when reply is null then 'not_json'
            when {json_values.as_text("reply.stock")} is null or {has_missing_field} then 'missing_field'
            when {" or ".join(f"{name} is null" for name in SIGNAL_FEATURES)} then 'not_number'
            when {" or ".join(f"abs({name}) > 1" for name in SIGNAL_FEATURES)} then 'out_of_range'
            when confidence < {min_confidence} then 'out_of_range'
            else 'ok' end""",
    )
    df = with_columns(
        df,
        **{
            name: f"if(verdict = 'ok', numbers.{name}, null)"
            for name in SIGNAL_FEATURES
        },
    )
    return df.drop("payload", "reply", "numbers")


def _extract_json_object(text: str) -> str:
    """Return SQL for the substring from the first ``{`` to the last ``}``, which is empty if there is none."""
    prefix_len = f"length(substring_index({text}, '{{', 1))"
    suffix_len = f"length(substring_index({text}, '}}', -1))"
    return f"substr({text}, {prefix_len} + 1, length({text}) - {prefix_len} - {suffix_len})"


def _parse_number(field: str) -> str:
    return f"coalesce({json_values.as_number(field)}, {parse_decimal(f'trim({json_values.as_text(field)})')})"


def select_accepted_signals(validated_replies: DataFrame) -> DataFrame:
    return validated_replies.filter("verdict = 'ok'").select(
        "ingest_seq", *SIGNAL_KEY, *SIGNAL_FEATURES
    )


def rejected(validated_replies: DataFrame) -> DataFrame:
    return validated_replies.filter("verdict <> 'ok'").select(
        "ingest_seq", *SIGNAL_KEY, "status", "verdict", "response"
    )


def drop_consumed_replies(
    validated_replies: DataFrame, exhausted_days: DataFrame
) -> DataFrame:
    """Drop replies up to and including each exhausted day's ``last_reply``, so later ones count as new attempts."""
    cutoffs = exhausted_days.selectExpr(
        "stock as spent_stock", "date as spent_date", "last_reply"
    )
    is_consumed = (
        "stock = spent_stock and date = spent_date and ingest_seq <= last_reply"
    )
    return validated_replies.join(cutoffs, expr(is_consumed), "left_anti")


def get_final_attempts(
    validated_replies: DataFrame, max_attempts: int = MAX_SCORER_ATTEMPTS
) -> DataFrame:
    """Return the final reply per stock and date, with its ``attempt`` number. Expects deduplicated replies.

    This is the first valid reply, unless a rate limit or ``max_attempts`` is hit first, in which case the
    signal values are null. Days that can still be retried are omitted.
    """
    projected = validated_replies.select(
        "ingest_seq", *SIGNAL_KEY, *SIGNAL_FEATURES, "status", "verdict"
    )
    attempts = with_columns(
        projected, attempt=Series(SIGNAL_KEY, "ingest_seq").row_number()
    ).filter(f"attempt <= {max_attempts}")
    terminal_attempts = attempts.filter(
        f"verdict = 'ok' or status = {HTTP_RATE_LIMITED} or attempt = {max_attempts}"
    )
    return first_by(terminal_attempts.drop("verdict", "status"), SIGNAL_KEY, "attempt")
