"""Rule-based licence detection in a single pass, without a shuffle.

1. Look up every word of a block in the set of rule keywords, and skip texts that contain none.
2. Search each remaining text with only the patterns whose keyword it contains.
3. Suppress matches contained in a longer match, such as "CC BY" in "CC BY-NC". Resolve any other overlaps by
   highest priority, then longest match, then rule order.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    concat,
    size,
    sort_array,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from basketwise.llm.batches import iter_text_blocks
from basketwise.llm.license_rules import BASE_PHRASES, NO_LABEL, RULES, Rule
from basketwise.llm.rows import limit_arrow_batch_size, long_id, text_bytes
from basketwise.llm.words import PUNCTUATION_TABLE, Words
from basketwise.sources.local import as_schema

BLOCK_BYTES = 2**19
SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, detections array<struct<"
    "first_word: bigint, end_word: bigint, label: string, pattern: string, confidence: double, suppressed: boolean>>"
)


class Match(NamedTuple):
    first_word: int
    end_word: int
    priority: int
    rule: int


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``detections`` per row, sorted by position with suppressed ones flagged.

    Words are runs of letters, digits and non-ASCII characters. Word positions are zero-based and ``end_word`` is
    exclusive. An empty or null text has no words and no detections.
    """
    scan = partial(
        _scan_batches, rules=rules, schema=to_arrow_schema(as_schema(SCAN_SCHEMA))
    )
    return (
        limit_arrow_batch_size(docs)
        .select(long_id(), text_bytes())
        .mapInArrow(scan, SCAN_SCHEMA)
    )


def license_report(scan_results: DataFrame) -> DataFrame:
    """Summarize each document: base phrase positions and labels, all ``labels``, and max confidence as ``score``.

    ``resolved_labels`` covers the unsuppressed detections; ``labels`` also includes the base labels.
    Documents with no detections get empty label lists, null positions and a score of 0.
    """
    base_detections = F.filter(
        "detections",
        lambda d: d["pattern"].isin([phrase for *_, phrase in BASE_PHRASES]),
    )
    resolved_detections = F.filter(
        "detections", lambda d: ~d["suppressed"] & (d["label"] != NO_LABEL)
    )
    return scan_results.select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        _join_distinct_labels(base_detections["label"]).alias("base_labels"),
        _join_distinct_labels(
            concat(base_detections["label"], resolved_detections["label"])
        ).alias("labels"),
        zeroifnull(array_max(resolved_detections["confidence"])).alias("score"),
        _join_distinct_labels(resolved_detections["label"]).alias("resolved_labels"),
    )


def resolve_overlaps(matches: Sequence[Match]) -> set[Match]:
    """Return the matches that are not suppressed by an overlapping match."""
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda m: (m.first_word, -m.end_word, -m.priority, m.rule)
    ):
        if match.end_word > max_end:
            outermost.append(match)
            max_end = match.end_word
    resolved, covered = set(), np.zeros(max_end, bool)
    for match in sorted(
        outermost, key=lambda m: (-m.priority, m.first_word - m.end_word, m.rule)
    ):
        span_covered = covered[match.first_word : match.end_word]
        if not span_covered.any():
            span_covered[:] = True
            resolved.add(match)
    return resolved


class Scanner:
    """Licence matcher that compiles the rules and indexes them by keyword."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.expressions = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            rule_ids_by_keyword[rule.keyword].append(rule_id)
        self.keywords = pa.array(list(rule_ids_by_keyword), pa.binary())
        self.gated = list(rule_ids_by_keyword.values())

    def detect(self, texts: pa.ListArray) -> list[list[tuple]]:
        """Return the detections for each text, given as a list of words."""
        keyword_ids = pc.index_in(texts.values, self.keywords).fill_null(-1).to_numpy()
        hit_positions = np.flatnonzero(keyword_ids >= 0)
        text_indices = (
            np.searchsorted(texts.offsets.to_numpy(), hit_positions, side="right") - 1
        )
        candidate_rules = defaultdict(list)
        for text_idx, keyword_id in set(
            zip(text_indices.tolist(), keyword_ids[hit_positions].tolist(), strict=True)
        ):
            candidate_rules[text_idx] += self.gated[keyword_id]
        detections = [[] for _ in range(len(texts))]
        for text_idx, rule_ids in candidate_rules.items():
            joined = pc.binary_join(texts[text_idx : text_idx + 1], b" ")[0].as_py()
            padded_text = f" {joined.decode(errors='replace')} "
            detections[text_idx] = list(
                self._described(
                    [m for i in rule_ids for m in self._matches(i, padded_text)]
                )
            )
        return detections

    def _matches(self, rule_id: int, padded_text: str) -> Iterator[Match]:
        word_idx = char_offset = 0
        for match in self.expressions[rule_id].finditer(padded_text):
            word_idx += padded_text.count(" ", char_offset, match.start())
            char_offset = match.start()
            yield Match(
                word_idx,
                word_idx + match[0].count(" "),
                self.rules[rule_id].evidence.priority,
                rule_id,
            )

    def _described(self, matches: list[Match]) -> Iterator[tuple]:
        resolved = resolve_overlaps(matches)
        for match in sorted(matches):
            label, _, pattern, evidence = self.rules[match.rule]
            yield match.first_word, match.end_word, label, pattern, evidence.confidence, match not in resolved


def _scan_batches(
    batches: Iterable[pa.RecordBatch], rules: Sequence[Rule], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    scanner = Scanner(rules)
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        words = Words.split(block["text"], PUNCTUATION_TABLE)
        yield pa.record_batch(
            [block["doc_id"], words.per_text, scanner.detect(words.as_lists())],
            schema=schema,
        )


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
