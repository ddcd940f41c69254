"""Column-name normalization for flow exports."""

from __future__ import annotations


def normalize_name(name: str) -> str:
    """Trim, lower-case and turn each space, '/' and '.' into '_'.

    ' Label ' becomes 'label' and 'Flow Bytes/s' becomes 'flow_bytes_s'.
    """
    return name.strip().lower().replace(" ", "_").replace("/", "_").replace(".", "_")


def normalized_names(names: list[str]) -> list[str]:
    """Normalize every name, failing when two raw names collide."""
    seen: dict[str, str] = {}
    out = []
    for raw in names:
        norm = normalize_name(raw)
        if norm in seen:
            raise ValueError(
                f"columns {seen[norm]!r} and {raw!r} both normalize to {norm!r}"
            )
        seen[norm] = raw
        out.append(norm)
    return out


def find_label_column(names: list[str], label: str = "label") -> str:
    """Return the raw name whose trimmed, lower-cased form is ``label``."""
    for raw in names:
        if raw.strip().lower() == label:
            return raw
    raise ValueError(f"the label column is missing: no column named {label!r} in {names}")
