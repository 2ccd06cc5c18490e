"""Parse user-defined data tests from a YAML file of models and one SQL file per custom test.

    models:
      - name: fact_sales
        columns:
          - name: customer_sk
            tests:
              - not_null
              - unique
              - relationships: {to: dim_customers, field: customer_sk}
              - custom: {file: no_test_customers.sql}

A custom test's SQL file is resolved relative to the YAML file and selects the failing rows,
referencing models as tables. It can call any Spark function, so treat it as code.
"""

import re
from pathlib import Path

import yaml

from feedmill.operators.checks import (
    Check,
    QueryCheck,
    RelationshipCheck,
    UniqueCheck,
    InvalidCheck,
    not_null,
)

# A parent model may also be written as ref('name').
_REF_PATTERN = re.compile(r"""ref\(\s*['"](\w+)['"]\s*\)""")


def read_checks(path: str) -> list[Check]:
    """Read the checks in a YAML file, in order. A misconfigured one becomes an ``InvalidCheck``."""
    config = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
    return [
        _parse_check(model["name"], column["name"], test, Path(path).parent)
        for model in config.get("models") or []
        for column in model.get("columns") or []
        for test in column.get("tests") or []
    ]


def _parse_check(model: str, column: str, test: str | dict, config_dir: Path) -> Check:
    kind, options = (
        next(iter(test.items())) if test and isinstance(test, dict) else (test, None)
    )
    match kind, options:
        case "not_null", _:
            return not_null(model, column)
        case "unique", _:
            return UniqueCheck(model, column)
        case "relationships", {"to": str(parent), "field": str(field)}:
            return RelationshipCheck(
                model, column, _REF_PATTERN.sub(r"\1", parent), field
            )
        case "custom", {"file": str(name)}:
            try:
                return QueryCheck(
                    model, column, (config_dir / name).read_text(encoding="utf-8")
                )
            except (OSError, UnicodeError) as error:
                return InvalidCheck(model, column, kind, str(error))
        case "relationships" | "custom", _:
            return InvalidCheck(
                model, column, kind, f"A {kind} test lacks its settings."
            )
    return InvalidCheck(
        model, column, str(kind), f"There is no kind of test called {kind}."
    )
