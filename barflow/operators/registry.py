"""Model registry with one model per symbol, stored as an event log with last-write-wins semantics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barflow.functions.literals import literal
from barflow.functions.series import Series
from barflow.operators.frames import with_columns, aggregate_by

VERSION_KEY = ("symbol", "version")
EVALUATION_TAG = "last_evaluated_run"
_FALLBACK_STAGE = "Production"


def model_versions(log: DataFrame) -> DataFrame:
    """Return every registered version with its run, stage, lower-cased aliases and evaluation tag."""
    alias_events = with_columns(
        log.filter("action = 'alias' and name is not null"), alias="lower(name)"
    )
    current_aliases = aggregate_by(
        alias_events, ["symbol", "alias"], version="max_by(version, log_seq)"
    )
    versions = aggregate_by(
        log.filter("action <> 'alias'").unionByName(
            current_aliases, allowMissingColumns=True
        ),
        VERSION_KEY,
        registered="bool_or(action = 'register')",
        run_id="max_by(run_id, log_seq) filter (where action = 'register')",
        stage="max_by(value, log_seq) filter (where action = 'stage')",
        aliases="sort_array(collect_list(alias))",
        last_evaluated_run=f"max_by(value, log_seq) filter (where action = 'tag' and name = '{EVALUATION_TAG}')",
    )
    return versions.filter("registered").drop("registered")


def explode_aliases(versions: DataFrame) -> DataFrame:
    return versions.selectExpr(
        "symbol", "explode(aliases) as alias", "version", "run_id"
    )


def resolve_aliases(log: DataFrame, aliases: Sequence[str]) -> DataFrame:
    """Resolve each alias to a version per symbol, falling back to the highest version in the production stage."""
    version_alias_pairs = with_columns(
        model_versions(log),
        alias=f"explode({literal([alias.lower() for alias in aliases])})",
    )
    candidates = with_columns(
        version_alias_pairs, named="array_contains(aliases, alias)"
    ).filter(f"named or stage = '{_FALLBACK_STAGE}'")
    resolved = aggregate_by(
        candidates, ["symbol", "alias"], best="max(struct(named, version, run_id))"
    )
    return resolved.selectExpr(
        "symbol",
        "alias",
        "if(best.named, 'alias', 'stage') as resolved_by",
        "best.version",
        "best.run_id",
    )


def build_alias_report(
    instruments: DataFrame,
    log: DataFrame,
    last_losses: DataFrame,
    aliases: Sequence[str],
) -> DataFrame:
    """Report each instrument's resolved aliases with the run's last losses, marking unresolved ones as ``none``."""
    resolved = resolve_aliases(log, aliases).join(last_losses, "run_id", "left")
    symbol_alias_pairs = instruments.selectExpr(
        "symbol", f"explode({literal(aliases)}) as alias"
    )
    return symbol_alias_pairs.join(resolved, ["symbol", "alias"], "left").selectExpr(
        "symbol",
        "alias",
        "coalesce(resolved_by, 'none') as resolved_by",
        "version",
        "run_id",
        "train_loss",
        "val_loss",
    )


def assign_versions(runs: DataFrame, log: DataFrame, alias: str) -> DataFrame:
    """Add each symbol's next version number as ``new_version``. Expects at most one run per symbol.

    A run that is ``already_registered`` keeps its version, which makes registration idempotent.
    ``aliased`` is the version ``alias`` currently points to, and ``last_seq`` is the symbol's latest ``log_seq``.
    """
    registry_state = aggregate_by(
        log,
        ["symbol"],
        highest="max(if(action = 'register', version, null))",
        aliased=f"max_by(version, log_seq) filter (where action = 'alias' and lower(name) = {literal(alias.lower())})",
        last_seq="max(log_seq)",
    )
    existing_versions = aggregate_by(
        log.filter("action = 'register'"), ["symbol", "run_id"], existing="max(version)"
    )
    assigned = with_columns(
        runs.join(existing_versions, ["symbol", "run_id"], "left").join(
            registry_state, "symbol", "left"
        ),
        new_version="coalesce(existing, highest + 1, 1)",
        new_alias=literal(alias),
        already_registered="existing is not null",
        last_seq="coalesce(last_seq, 0)",
    )
    return assigned.drop("existing", "highest")


def build_registration_events(assigned: DataFrame) -> DataFrame:
    """Build events that register new runs from ``assign_versions`` and point the alias at each run, new or existing."""
    return _explode_events(assigned, _registration_event_exprs("true"))


def challenge_events(assigned: DataFrame, log: DataFrame) -> DataFrame:
    """Build registration events for ``promoted`` runs, and tag each incumbent ``version`` with its ``evaluation``."""
    return _explode_events(
        _join_tags(assigned, log),
        [_tag_event_expr(), *_registration_event_exprs("promoted")],
    )


def build_evaluation_events(evaluations: DataFrame, log: DataFrame) -> DataFrame:
    """Build events that tag each evaluated ``version`` with the maximum ``run_id`` among its evaluations."""
    versions = _join_tags(
        aggregate_by(evaluations, VERSION_KEY, evaluation="max(run_id)"), log
    )
    with_latest_seq = versions.join(
        aggregate_by(log, ["symbol"], latest="max(log_seq)"), "symbol"
    )
    return _explode_events(
        with_columns(
            with_latest_seq,
            last_seq=f"latest + {Series(('symbol',), 'version').position()} - 1",
        ),
        [_tag_event_expr()],
    )


def build_promotion_events(winners: DataFrame, log: DataFrame) -> DataFrame:
    """Build events that point ``production`` at each ``new_version``, if it still resolves to ``old_version``."""
    current_versions = resolve_aliases(log, ["production"]).selectExpr(
        "symbol", "version as old_version"
    )
    promotions = winners.join(current_versions, current_versions.columns).join(
        aggregate_by(log, ["symbol"], last_seq="max(log_seq)"), "symbol"
    )
    return _explode_events(
        promotions, [_event_expr("true", "alias", "new_version", name="'production'")]
    )


def _join_tags(versions: DataFrame, log: DataFrame) -> DataFrame:
    tags = log.filter(f"action = 'tag' and name = '{EVALUATION_TAG}'")
    return versions.join(
        aggregate_by(tags, VERSION_KEY, tag="max_by(value, log_seq)"),
        list(VERSION_KEY),
        "left",
    )


def _tag_event_expr() -> str:
    return _event_expr(
        "not tag <=> evaluation",
        "tag",
        "version",
        name=literal(EVALUATION_TAG),
        value="evaluation",
    )


def _registration_event_exprs(condition: str) -> list[str]:
    return [
        _event_expr(
            f"{condition} and not already_registered",
            "register",
            "new_version",
            run_id="run_id",
        ),
        _event_expr(
            f"{condition} and not aliased <=> new_version",
            "alias",
            "new_version",
            name="new_alias",
        ),
    ]


def _event_expr(condition: str, action: str, version: str, **fields: str) -> str:
    fields_sql = ", ".join(
        f"string({fields.get(name, 'null')}) as {name}"
        for name in ("run_id", "name", "value")
    )
    return f"if({condition}, struct('{action}' as action, {version} as version, {fields_sql}), null)"


def _explode_events(assigned: DataFrame, event_exprs: Sequence[str]) -> DataFrame:
    """Explode each row's non-null events, numbering them after ``last_seq``. Order only matters within a symbol."""
    exploded = assigned.selectExpr(
        "symbol",
        "last_seq",
        f"posexplode(array({', '.join(event_exprs)})) as (index, event)",
    )
    return exploded.filter("event is not null").selectExpr(
        "last_seq + 1 + index as log_seq", "symbol", "event.*"
    )
