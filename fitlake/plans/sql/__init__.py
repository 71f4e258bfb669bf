"""DuckDB SQL stating what each query returns, used to check the Spark jobs.

Each `<query>.sql` file holds one SELECT over the lake tables, registered as views under
their names (activity_feed, daily_activity, sleep_day). Its first line may name shared
definitions (`-- uses: a, b`), kept in `_<name>.sql` files as common table expressions;
they are prepended in dependency order.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:") :].split(",") if u.strip()]
    return []


def _fragments(names: list[str], seen: list[str]) -> list[str]:
    for name in names:
        if name in seen:
            continue
        text = (_HERE / f"_{name}.sql").read_text()
        _fragments(_uses(text), seen)
        seen.append(name)
    return seen


def _strip_uses(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).strip()


def load(name: str) -> str:
    """The full SQL of one check, with its shared definitions."""
    body = (_HERE / f"{name}.sql").read_text()
    parts = [_strip_uses((_HERE / f"_{f}.sql").read_text()) for f in _fragments(_uses(body), [])]
    query = _strip_uses(body)
    if not parts:
        return query
    if query.upper().startswith("WITH "):
        parts.append(query[5:])
        return "WITH " + ",\n".join(parts[:-1]) + ",\n" + parts[-1]
    return "WITH " + ",\n".join(parts) + "\n" + query


def load_checks() -> dict[str, str]:
    """Every check, by query name."""
    return {p.stem: load(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
