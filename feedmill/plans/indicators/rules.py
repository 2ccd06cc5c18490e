"""Configurable rules for the indicator jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import yaml

from feedmill.operators.features import UNKNOWN_LABEL, Band, Formula

# Supported strategies for handling missing values.
REMOVE, INTERPOLATE = "remove", "interpolate"

# Ratio of net foreign direct investment (FDI) inflows to HDI.
INVESTMENT_RATIO = Formula("fdi_to_hdi_ratio", "fdi_net_inflows / hdi_value")

# HDI levels and their exclusive upper bounds.
DEVELOPMENT_LEVELS = (
    Band("Low", 0.55),
    Band("Medium", 0.7),
    Band("High", 0.8),
    Band("Very High", 1.01),
)


@dataclass(frozen=True)
class Rules:
    """Configuration for cleaning, joining and enriching the panels.

    ``missing_values`` is 'remove' or 'interpolate'. With ``strict``, a duplicate country-year key
    fails the job before it publishes; otherwise the key is quarantined and the job continues.
    """

    formulas: Sequence[Formula] = (INVESTMENT_RATIO,)
    levels: Sequence[Band] = DEVELOPMENT_LEVELS
    missing_values: str = REMOVE
    strict: bool = False

    def __post_init__(self) -> None:
        if self.missing_values not in (REMOVE, INTERPOLATE):
            raise ValueError(
                f"missing_values is {self.missing_values!r}; use {REMOVE!r} or {INTERPOLATE!r}."
            )

    @property
    def interpolates(self) -> bool:
        """Whether to interpolate missing values instead of dropping incomplete rows."""
        return self.missing_values == INTERPOLATE

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "Rules":
        """Build rules from a mapping. Missing keys use defaults; unknown keys are ignored."""
        overrides = {
            key: settings[key]
            for key in ("missing_values", "strict")
            if key in settings
        }
        if "feature_engineering" in settings:
            overrides["formulas"] = [
                Formula(entry.get("target_col"), entry.get("formula"))
                for entry in settings["feature_engineering"] or []
            ]
        if "hdi_rules" in settings:
            overrides["levels"] = [
                Band(
                    entry.get("label", UNKNOWN_LABEL), float(entry.get("max_value", 0))
                )
                for entry in settings["hdi_rules"] or []
            ]
        return cls(**overrides)

    @classmethod
    def from_file(cls, path: str) -> "Rules":
        """Load rules from a YAML or JSON settings file."""
        with open(path, encoding="utf-8") as settings_file:
            return cls.from_settings(yaml.safe_load(settings_file) or {})
