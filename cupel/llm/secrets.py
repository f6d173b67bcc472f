"""Incremental secret scanning across all file versions, deduplicated so that identical content is scanned once.

Implemented entirely with DataFrame operations and SQL functions.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.llm.columns import bind_once, find_regex_spans, record, text_or_empty
from cupel.operators.lookup import can_broadcast, lookup_join
from cupel.sources import storage
from cupel.sources.scratch import materialize

_FINDINGS_TYPE = "array<struct<rule_version: string, start: int, end: int>>"
_LEDGER_COLUMNS = {
    "blob_id": "string",
    "rule_versions": "array<string>",
    "findings": _FINDINGS_TYPE,
}
_ARRAY_COLUMNS = ("rule_versions", "findings")


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one ``kind`` of secret as leftmost non-overlapping matches of the Java regex ``pattern``.

    A match is dropped, and not retried, if its capture group ``secret_group`` is shorter than ``min_length``.
    Texts without the literal ``keyword`` are skipped, so every match must contain it.
    """

    kind: str
    pattern: str
    keyword: str = ""
    min_length: int = 0
    secret_group: int = 0

    @property
    def version(self) -> str:
        """A fingerprint of the rule. Any change to the rule makes the ledger rescan all blobs with it."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def findings(self, text: Column) -> Column:
        """Return the spans of this rule's matches in ``text``. The secret values are never stored."""

        def is_long_enough(match: Column) -> Column:
            if not self.secret_group:
                return F.length(match.value) >= self.min_length
            return (
                F.length(F.regexp_extract(match.value, self.pattern, self.secret_group))
                >= self.min_length
            )

        def to_finding(match: Column) -> Column:
            return record(
                rule_version=F.lit(self.version), start=match.start, end=match.end
            )

        spans = F.transform(
            F.filter(find_regex_spans(text, self.pattern), is_long_enough), to_finding
        )
        return F.when(text.contains(self.keyword), spans).otherwise(F.array())


# Generic credential patterns.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        secret_group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", "AKIA", min_length=16),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Credentials with a published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-{5}BEGIN [A-Z ]{0,20}PRIVATE KEY-{5}[A-Za-z0-9+/=\s]*+(?:-{5}END [A-Z ]++-{5})?",
        "-----",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", ".eyJ"
    ),
    SecretRule("url_password", r"(?<=://)[^\s/:@]{1,128}+:[^\s/@]{3,128}+(?=@)", "://"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9+/_.~=-]{20,}+", "Bearer "),
    SecretRule(
        "prefixed",
        r"\b(?:gh[pousr]|github_pat|[sr]k_live|npm|hf)_[A-Za-z0-9_]{24,}+",
        "_",
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


@dataclass(frozen=True)
class SecretLedger:
    """Scan results per blob and rule version, stored in ``folder``. A blob is a text identified by its SHA-256.

    Each scan commits one subfolder atomically, so an interrupted scan adds nothing. Duplicate entries
    from concurrent scans are deduplicated on read.

    Null text is treated as the empty blob. Rows with identical text share a blob, and empty input adds no entries.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[SecretRule] = DEFAULT_RULES

    def scan(self, file_versions: DataFrame, *, text_column: str = "text") -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return how many were scanned."""
        text = text_or_empty(text_column)
        blobs_df = file_versions.select(
            F.sha2(text, 256).alias("blob_id"), text.alias("text")
        )
        unseen_df = materialize(
            self._unseen(blobs_df.select("blob_id")), "unseen-blobs"
        )
        if can_broadcast(unseen_df):
            # The usual case after the first scan. Broadcasting avoids shuffling the text of already scanned blobs.
            pending_df = blobs_df.join(
                F.broadcast(unseen_df), "blob_id"
            ).dropDuplicates(["blob_id"])
        else:
            pending_df = blobs_df.dropDuplicates(["blob_id"]).join(unseen_df, "blob_id")

        rule_findings = [
            F.when(
                F.array_contains("rule_versions", rule.version),
                rule.findings(F.col("text")),
            ).otherwise(F.array())
            for rule in self.rules
        ]
        entries_df = pending_df.select(
            "blob_id",
            "rule_versions",
            F.flatten(F.array(*rule_findings)).cast(_FINDINGS_TYPE).alias("findings"),
        )
        observation = Observation()
        with storage.transient_folder(
            self.spark, self.folder, "_incoming"
        ) as staging_dir:
            entries_df.observe(
                observation, F.sum(F.size("rule_versions")).alias("scanned")
            ).write.parquet(staging_dir)
            if num_scanned := observation.get.get("scanned") or 0:
                storage.move(
                    self.spark,
                    staging_dir,
                    storage.join(self.folder, f"scan-{uuid.uuid4().hex}"),
                )
        return num_scanned

    def findings(
        self, file_versions: DataFrame, *, text_column: str = "text"
    ) -> DataFrame:
        """Add ``blob_id`` and ``secrets`` to every row of ``file_versions``, overwriting columns with those names.

        ``secrets`` lists ``kind``, ``start`` and ``end`` (code points, end exclusive), sorted by start and then rule
        order. It is null if any current rule hasn't scanned the blob, since the blob isn't known to be clean.
        """
        current_versions = self._versions()
        kinds = F.array(*(F.lit(rule.kind) for rule in self.rules))
        ledger_df = (
            self._entries()
            .groupBy("blob_id")
            .agg(
                *(F.flatten(F.collect_set(name)).alias(name) for name in _ARRAY_COLUMNS)
            )
        )

        def to_sortable_span(finding: Column) -> Column:
            return record(
                start=finding.start,
                rule=F.array_position(current_versions, finding.rule_version),
                end=finding.end,
            )

        def drop_stale_and_duplicate_spans(spans: Column) -> Column:
            # Comparing adjacent elements is linear, whereas array_distinct would compare all pairs of structs.
            return F.filter(
                spans,
                lambda span, i: (span.rule > 0) & ~span.eqNullSafe(F.get(spans, i - 1)),
            )

        sorted_spans = bind_once(
            F.sort_array(F.transform("findings", to_sortable_span)),
            drop_stale_and_duplicate_spans,
        )
        secrets = F.transform(
            sorted_spans,
            lambda span: record(
                kind=kinds[span.rule - 1], start=span.start, end=span.end
            ),
        )
        fully_scanned_df = ledger_df.where(
            F.size(F.array_except(current_versions, "rule_versions")) == 0
        )
        keyed_df = file_versions.withColumn(
            "blob_id", F.sha2(text_or_empty(text_column), 256)
        ).drop("secrets")
        return lookup_join(
            keyed_df,
            fully_scanned_df.select("blob_id", secrets.alias("secrets")),
            "blob_id",
        )

    def _unseen(self, blob_ids: DataFrame) -> DataFrame:
        """Return the blobs that still need scanning, each with its pending ``rule_versions``."""
        seen_df = (
            self._entries()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
        )
        pending_versions = F.array_except(
            self._versions(), F.coalesce("seen", F.array())
        ).alias("rule_versions")
        return (
            blob_ids.distinct()
            .join(seen_df, "blob_id", "left")
            .select("blob_id", pending_versions)
            .where("size(rule_versions) > 0")
        )

    def _versions(self) -> Column:
        return F.array(*(F.lit(rule.version) for rule in self.rules))

    def _entries(self) -> DataFrame:
        if scan_paths := storage.glob_paths(
            self.spark, storage.join(storage.literal(self.folder), "scan-*")
        ):
            schema = ", ".join(
                f"{name} {data_type}" for name, data_type in _LEDGER_COLUMNS.items()
            )
            return self.spark.read.schema(schema).parquet(
                *map(storage.literal, scan_paths)
            )
        return self.spark.range(0).select(
            *(
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in _LEDGER_COLUMNS.items()
            )
        )
