"""Mandatory-field and whitelist rules configured in tables instead of code.

``mandatory_rules`` has one row per rule set, feed and required path; ``whitelist_rules`` has one per
table column. They compile to the same ``Feed`` and ``TableSpec`` types as the built-in rules.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row

from firmlake.feeds import FEEDS, Feed, TableSpec
from firmlake.sources.lake import RESERVED_NAMES, Lake

logger = logging.getLogger(__name__)

MANDATORY_RULES = "mandatory_rules"
WHITELIST_RULES = "whitelist_rules"
MAX_RULES = 100_000
STANDARD_RULES = "standard"

# Characters that are invalid in a folder name or would hide the folder from readers.
_INVALID_FOLDER_CHARS = re.compile(r"\A[._]|[\x00-\x1f/\\:%=*?\[\]{}]")
_MAX_NAME_BYTES = 200
_SCHEMAS = {
    MANDATORY_RULES: "rule_id bigint, rule_set string, feed string, field_path string",
    WHITELIST_RULES: (
        "rule_id bigint, feed string, target_table string, array_root string, "
        "field_path string, column_alias string"
    ),
}


@dataclass(frozen=True)
class WhitelistedTable:
    """A table defined by whitelist rules, with the rule id for each column.

    ``renamed`` maps sanitized table and column names to the names originally requested.
    """

    feed: str
    table: TableSpec
    rule_ids: list[int]
    renamed: dict[str, str]


def read_rule_table(lake: Lake, name: str) -> DataFrame:
    """Read a rule table from the data folder, stored as Parquet or as a JSON array of rows."""
    if lake.has_given(name):
        return lake.given(name)
    path = f"{lake.data_dir}/{name}.json"
    return lake.spark.read.json(path, _SCHEMAS[name], multiLine=True, mode="FAILFAST")


def _read_rules(lake: Lake, name: str) -> list[Row]:
    rules = read_rule_table(lake, name).take(MAX_RULES + 1)
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"{name} has more than {MAX_RULES} rules, too many to compile into a plan"
        )
    return sorted(rules, key=lambda rule: rule.rule_id)


def read_mandatory_paths(lake: Lake) -> dict[str, dict[str, list[str]]]:
    """Return the required field paths, grouped by rule set and feed."""
    paths: dict[str, dict[str, list[str]]] = {}
    for rule in _read_rules(lake, MANDATORY_RULES):
        paths.setdefault(rule.rule_set, {}).setdefault(rule.feed, []).append(
            rule.field_path
        )
    return paths


def get_rule_set_paths(lake: Lake, rule_set: str) -> dict[str, list[str]]:
    """Return a rule set's required paths by feed. Only the standard rule set may be empty."""
    rule_sets = {STANDARD_RULES: {}, **read_mandatory_paths(lake)}
    if rule_set not in rule_sets:
        raise ValueError(f"{MANDATORY_RULES} has no rule set {rule_set!r}")
    return rule_sets[rule_set]


def build_whitelisted_tables(lake: Lake) -> list[WhitelistedTable]:
    """Build one table definition per distinct feed, target table and array root.

    Valid folder and Parquet column names are left unchanged. Empty or duplicate names (compared
    case-insensitively) are suffixed with their rule id, and characters that are invalid in folder
    names are percent-encoded. Every rename is logged.
    """
    rules_by_table = defaultdict(list)
    for rule in _read_rules(lake, WHITELIST_RULES):
        rules_by_table[rule.feed, rule.target_table, rule.array_root].append(rule)

    tables = []
    table_names = {""}
    for (feed, target, array_root), rules in rules_by_table.items():
        encoded = _INVALID_FOLDER_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", target
        ).encode()
        name = _reserve_unique_name(
            encoded[:_MAX_NAME_BYTES].decode(errors="ignore"), rules[0], table_names
        )
        column_names = {"", "load_timestamp"}
        columns = {
            _reserve_unique_name(rule.column_alias, rule, column_names): rule.field_path
            for rule in rules
        }
        name_pairs = zip(
            [name, *columns], [target, *(rule.column_alias for rule in rules)]
        )
        renamed = {
            stored: requested for stored, requested in name_pairs if stored != requested
        }
        for stored, requested in renamed.items():
            logger.warning(
                "%r of the table %r can only be stored as %r", requested, target, stored
            )
        rule_ids = [rule.rule_id for rule in rules]
        tables.append(
            WhitelistedTable(
                feed, TableSpec(name, columns, array_root), rule_ids, renamed
            )
        )
    return tables


def _reserve_unique_name(name: str, rule: Row, used_names: set[str]) -> str:
    while name.lower() in used_names:
        name = f"{name}_{rule.rule_id}"
    used_names.add(name.lower())
    return name


def build_feeds(
    paths_by_feed: Mapping[str, Sequence[str]], tables: Sequence[WhitelistedTable] = ()
) -> list[Feed]:
    """Return copies of the built-in feeds with the given mandatory paths and tables."""
    return [
        replace(
            feed,
            mandatory=tuple(paths_by_feed.get(feed.name, ())),
            tables=tuple(entry.table for entry in tables if entry.feed == feed.name),
        )
        for feed in FEEDS
    ]


def resolve_feeds(lake: Lake, rule_set: str | None) -> Sequence[Feed]:
    """Return the feeds for a rule set and the whitelist, or the built-in feeds if none is given.

    The whitelist is rejected if any of its names is reserved or cannot be stored unchanged.
    """
    if rule_set is None:
        return FEEDS
    tables = build_whitelisted_tables(lake)
    for entry in tables:
        invalid_names = [
            *entry.renamed.values(),
            *(name for name in [entry.table.name] if name.lower() in RESERVED_NAMES),
            *(name for name in entry.table.columns if name.lower() == "ref_date"),
        ]
        if invalid_names:
            raise ValueError(
                f"{WHITELIST_RULES} has names that the warehouse cannot keep: {invalid_names}"
            )
    return build_feeds(get_rule_set_paths(lake, rule_set), tables)
