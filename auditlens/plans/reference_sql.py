"""Reference SQL for DuckDB, stating what several datasets return.

Each ``sql/<name>.sql`` file computes one dataset from the repository tables,
registered as views under their own names, with the checked parameters (site
5, as_of 2025-01-01 00:00:00). A first line ``-- uses: a, b`` names other
datasets the file reads; those with a file of their own are prefixed as common
table expressions, the others (sessions, directory, histories) are expected as
tables. The tests compare each Spark plan with its file.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files("auditlens.plans").joinpath("sql", f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def input_datasets(name: str) -> set[str]:
    """The datasets without reference SQL that the statement for ``name`` reads as tables."""
    if name not in available():
        return {name}
    return set().union(*map(input_datasets, _uses(_text(name))))


def reference_sql(name: str) -> str:
    """The complete statement for ``name`` with its dependencies as CTEs."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(stack + (n,))}")
        for dep in _uses(_text(n)):
            if dep in available():
                visit(dep, stack + (n,))
        order.append(n)

    visit(name, ())
    deps = order[:-1]
    if not deps:
        return _body(_text(name))
    ctes = ",\n".join(f"{d} AS (\n{_body(_text(d))}\n)" for d in deps)
    final = _body(_text(name))
    if final.lstrip().upper().startswith("WITH"):
        final = f"SELECT * FROM (\n{final}\n) AS result"
    return f"WITH {ctes}\n{final}"


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files("auditlens.plans").joinpath("sql").iterdir() if p.name.endswith(".sql")
    )
