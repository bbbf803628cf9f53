"""Incremental secret scanning across all file versions, skipping content that was already scanned."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.functions.hashing import digest
from callyield.functions.names import quoted
from callyield.llm import corpus
from callyield.llm.spans import SPANS_TYPE
from callyield.storage.folders import Folder
from callyield.storage.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A rule for leftmost matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    Shorter matches are discarded, and the search resumes after them. Texts are prefiltered with
    Arrow's faster RE2 engine. If RE2 does not support the pattern, provide a ``hint``: an
    RE2-compatible pattern that matches every text that ``pattern`` matches.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str = ""

    @property
    def version(self) -> int:
        """A hash of the definition, so that an edited rule is rerun on every blob."""
        definition_hash = hashlib.sha256(repr(astuple(self)).encode()).digest()
        return int.from_bytes(definition_hash[:8], signed=True)

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield the row index, start offset and end offset of each match."""
        candidate_mask = pc.match_substring_regex(texts, self.hint or self.pattern)
        for row_idx in pc.indices_nonzero(candidate_mask).to_pylist():
            for match in re.finditer(self.pattern, texts[row_idx].as_py(), re.ASCII):
                if len(match[self.group]) >= self.min_length:
                    yield row_idx, *match.span()


# Credential assignments, cloud access keys and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats: PEM keys, JWTs, URL user info, HTTP bearer tokens and prefixed API tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]|-(?!----))*+(?:-----END [A-Z ]+-----)?",
        hint="PRIVATE KEY",
    ),
    Rule("jwt", r"eyJ(?<![\w-]...)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", hint="eyJ"),
    Rule("url_login", r"://[^\s/:@]++:[^\s/@]{3,}+@", hint="://"),
    Rule("bearer", r"Bearer [\w.~+/-]{24,}=*"),
    Rule(
        "api_token", r"gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[\w-]{20,}|sk_live_\w{16,}"
    ),
)
RULES = BASE_RULES + FORMAT_RULES

_FINDINGS_TYPE = "array<struct<rule: bigint, start: int, end: int>>"
_ARROW_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.int64(), "start": pa.int32(), "end": pa.int32()})
)


class BlobLedger:
    """A Parquet table that records the rule versions applied to each blob, and their findings.

    A blob is a text identified by its SHA-256. A scan and its findings are written in the same
    row, so an interrupted run leaves no partial entries. The ledger stores only offsets, never
    the secrets themselves.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Folder(spark, path).create().path

    def entries(self) -> DataFrame:
        """Return one row per blob and scan: ``blob``, the ``rules`` applied and their ``findings``."""
        schema = f"blob binary, rules array<bigint>, findings {_FINDINGS_TYPE}"
        return self.spark.read.schema(schema).parquet(self.path)

    def scan(
        self,
        versions_df: DataFrame,
        path: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Run the scans missing from the ledger and return each row's ``path`` columns and ``spans``.

        The ``path`` columns identify where a ``text`` came from, such as a file name and revision.
        Only one row per blob is scanned, however many paths contain it. Spans are sorted by start
        offset and then by order in ``rules``; spans from different rules may overlap.

        Returns one row per input row, including duplicates and rows with null path values. Empty
        input gives empty output. Texts are never truncated; null and empty texts have no spans.
        Other columns are ignored.
        """
        texts_df = versions_df.select(
            F.struct(*map(quoted, path)).alias("path"), corpus.sanitize_text()
        )
        texts_df = texts_df.withColumn("blob", digest(F.col("text")))
        paths_df = materialize(texts_df.drop("text"))
        # Salt the join key with the path hash so that heavily duplicated blobs do not cause skew.
        path_hash = F.xxhash64("path", "blob")
        blobs_df = materialize(
            paths_df.groupBy("blob").agg(
                F.min(path_hash).alias("place"), F.count("*").alias("paths")
            )
        )
        pending_df = texts_df.select("blob", path_hash.alias("place"), "text").join(
            self._unseen(blobs_df, rules), ["blob", "place"]
        )
        _scan_blobs(pending_df, rules).write.mode("append").parquet(self.path)

        spans_df = self._spans(rules).join(blobs_df.select("blob", "paths"), "blob")
        spans = F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans")
        return (
            corpus.build_lookup(spans_df, ["blob"], "paths")
            .join(paths_df, "left")
            .select("path.*", spans)
        )

    def _unseen(self, blobs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        applied_rules = F.flatten(F.collect_set("rules")).alias("applied")
        history_df = blobs_df.join(
            self.entries().groupBy("blob").agg(applied_rules), "blob", "left"
        )
        requested_rules = F.lit([rule.version for rule in rules]).cast("array<bigint>")
        pending_rules = F.coalesce(
            F.array_except(requested_rules, "applied"), requested_rules
        )
        return history_df.select("blob", "place", pending_rules.alias("rules")).filter(
            "size(rules) > 0"
        )

    def _spans(self, rules: Sequence[Rule]) -> DataFrame:
        versions = F.lit([rule.version for rule in rules]).cast("array<bigint>")
        rank = (F.array_position(versions, F.col("rule")) - 1).cast("int")
        kind = F.get(F.lit([rule.kind for rule in rules]).cast("array<string>"), "rank")
        span = F.struct("start", "rank", "end", kind.alias("kind"))
        findings_df = (
            self.entries().select("blob", F.inline("findings")).withColumn("rank", rank)
        )
        by_blob = findings_df.filter("rank >= 0").groupBy("blob")
        return by_blob.agg(F.sort_array(F.collect_set(span)).alias("spans"))


def _scan_blobs(pending_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_batch(texts: pa.Array, pending_rules: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for version, rule in rules_by_version.items():
            indices = pending_rules.value_parent_indices().filter(
                pc.equal(pending_rules.flatten(), version)
            )
            pending_texts = texts if len(indices) == len(texts) else texts.take(indices)
            for idx, start, end in rule.find(pending_texts):
                findings[indices[idx].as_py()].append((version, start, end))
        return pa.array(findings, _ARROW_FINDINGS_TYPE)

    findings_col = F.arrow_udf(scan_batch, _FINDINGS_TYPE)("text", "rules")
    return pending_df.select("blob", "rules", findings_col.alias("findings"))
