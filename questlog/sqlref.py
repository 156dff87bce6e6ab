"""Reference SQL for checking the Spark jobs against DuckDB.

Each `<name>.sql` file beside the operator code states, in plain SQL over the input tables
(`game_events`, `exchange_rates`, `event_log_lines`), what one query returns. The statements are
written the naive way (whole-history windows per player) and serve only as tests of the Spark
plans. A first line `-- uses: a, b as c` names the statements it builds on; `b as c` means the
statement `b` is visible under the name `c`.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def _find(name: str) -> Path:
    hits = sorted(_ROOT.rglob(f"{name}.sql"))
    if not hits:
        raise KeyError(f"no reference SQL named {name!r}")
    return hits[0]


def _parse(name: str) -> tuple[list[tuple[str, str]], str]:
    text = _find(name).read_text()
    uses: list[tuple[str, str]] = []
    body_lines = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            for item in line.removeprefix("-- uses:").split(","):
                parts = item.split()
                if not parts:
                    continue
                source = parts[0]
                alias = parts[2] if len(parts) == 3 and parts[1].lower() == "as" else source
                uses.append((source, alias))
        else:
            body_lines.append(line)
    return uses, "\n".join(body_lines).strip().rstrip(";")


def _build(name: str, renames: dict[str, str]) -> str:
    uses, body = _parse(name)
    scope = dict(renames)
    scope.update({alias: source for source, alias in uses if alias != source})
    ctes = []
    for dep, alias in uses:
        target = scope.get(alias, dep)
        if target == name:
            # A statement never stands in for itself: it builds on the plain one.
            target = dep
        ctes.append(f"{alias} AS (\n{_build(target, scope)}\n)")
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"


def reference_sql(name: str) -> str:
    """The statement for `name`, with what it builds on inlined as (nested) CTEs."""
    return _build(name, {})


def available() -> list[str]:
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
