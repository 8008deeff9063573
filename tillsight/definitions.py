"""Reference SQL for the queries, in the DuckDB dialect.

The statements live in each package's ``sql`` directory and favor readability over performance.
Tests compare every query against its reference SQL; jobs never run it.
"""

from pathlib import Path
from string import Template

from tillsight.quality.rules import BUSINESS_KEY, STANDARD_RULES, QualityRules


def sql_definition(name: str, rules: QualityRules = STANDARD_RULES) -> str:
    """Render the ``<name>.sql`` template, recursively expanding ``$other`` from ``other.sql``."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    substitutions = {
        "business_key": ", ".join(BUSINESS_KEY),
        "min_amount": rules.min_amount,
        "max_amount": rules.max_amount,
    }
    for dependency in set(template.get_identifiers()) - substitutions.keys():
        substitutions[dependency] = sql_definition(dependency, rules)
    return template.substitute(substitutions)
