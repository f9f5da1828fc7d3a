"""Business settings: feed definitions, header aliases and status mappings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import yaml

ROSTER = "provider_roster"
ONBOARDING = "onboarding_tracker"
AUDIT = "directory_audit"

# Canonical fields of the staging schema, in column order.
FIELDS = (
    "provider_name",
    "provider_npi",
    "specialty_name",
    "market_name",
    "team_code",
    "workflow_status",
    "received_date",
    "completed_date",
    "effective_date",
    "audit_date",
    "audit_result",
    "audit_issue_type",
    "owner_name",
    "phone_number",
    "address_line",
)
DATE_FIELDS = tuple(name for name in FIELDS if name.endswith("_date"))
FILE_FORMATS = ("csv", "xlsx")


@dataclass(frozen=True)
class Feed:
    """Configuration for a monthly source file feed.

    ``pattern`` must match the full file name, with ``*`` as a wildcard. ``aliases`` maps each of the feed's
    canonical fields to its alternative header names, in priority order.
    """

    name: str
    pattern: str
    file_format: str
    aliases: Mapping[str, tuple[str, ...]]
    required: bool = True

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"Feed {self.name} has format {self.file_format!r}; expected one of {FILE_FORMATS}."
            )
        if unknown_fields := sorted(set(self.aliases) - set(FIELDS)):
            raise ValueError(
                f"Feed {self.name} maps unknown fields: {', '.join(unknown_fields)}."
            )

    def headers_for(self, field: str) -> tuple[str, ...]:
        """Return the accepted header names for ``field``, in priority order."""
        return (field, *self.aliases[field]) if field in self.aliases else ()


# File name patterns and headers used by upstream sources.
STANDARD_FEEDS = (
    Feed(
        ROSTER,
        "provider_roster_*.csv",
        "csv",
        {
            "provider_name": ("Provider Name",),
            "provider_npi": ("NPI",),
            "specialty_name": ("Specialty",),
            "market_name": ("County", "Market"),
            "team_code": ("Team",),
            "workflow_status": ("Contract Status", "Roster Status"),
            "effective_date": ("Effective Date",),
            "phone_number": ("Phone",),
            "address_line": ("Address",),
        },
    ),
    Feed(
        ONBOARDING,
        "onboarding_tracker_*.xlsx",
        "xlsx",
        {
            "provider_npi": ("NPI",),
            "market_name": ("Market",),
            "team_code": ("Team",),
            "owner_name": ("Owner",),
            "received_date": ("Intake Date",),
            "completed_date": ("Completion Date",),
            "workflow_status": ("Onboarding Stage",),
        },
    ),
    Feed(
        AUDIT,
        "directory_audit_*.csv",
        "csv",
        {
            "provider_npi": ("NPI",),
            "market_name": ("Market",),
            "audit_date": ("Audit Date",),
            "audit_result": ("Audit Result",),
            "audit_issue_type": ("Issue Type",),
            "workflow_status": ("Directory Status",),
        },
    ),
)

# Null placeholders found in spreadsheets and database exports.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@dataclass(frozen=True)
class Settings:
    """Settings that an operations team can configure without code changes."""

    feeds: tuple[Feed, ...] = STANDARD_FEEDS
    null_words: tuple[str, ...] = NULL_TOKENS
    open_statuses: tuple[str, ...] = ("pending", "received", "in_review", "onboarding")
    complete_statuses: tuple[str, ...] = (
        "completed",
        "ready_for_directory",
        "published",
    )
    failing_audit_results: tuple[str, ...] = ("fail", "failed", "issue", "error")
    sla_days: int = 30
    forecast_window: int = 3

    def __post_init__(self) -> None:
        if overlapping_statuses := sorted(
            set(self.open_statuses) & set(self.complete_statuses)
        ):
            raise ValueError(
                f"A status cannot be both open and complete: {', '.join(overlapping_statuses)}."
            )
        for name, min_value in (("sla_days", 0), ("forecast_window", 1)):
            if not isinstance(value := getattr(self, name), int) or value < min_value:
                raise ValueError(
                    f"{name} must be a whole number of at least {min_value}, not {value!r}."
                )

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load settings from a YAML or JSON file keyed by field name. Omitted keys keep their defaults."""
        config = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        if "feeds" in config:
            config["feeds"] = [
                _parse_feed(feed_config) for feed_config in config["feeds"]
            ]
        return cls(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in config.items()
            }
        )


def _parse_feed(feed_config: dict) -> Feed:
    aliases = {
        field: tuple(headers or ()) for field, headers in feed_config["aliases"].items()
    }
    return Feed(**{**feed_config, "aliases": aliases})


DEFAULTS = Settings()
