"""Test helper that limits per-task fan-in during a multi-hop shuffle."""

from wakemap.llm import blocks


def enforce_relay_fan_in(monkeypatch, max_origins: int) -> None:
    """Fail any relay task that merges rows from more than ``max_origins`` origins at once."""
    original_merge = blocks._joined

    def merge_with_limit(rows):
        if "team" in rows.column_names and len(rows) > max_origins:
            raise MemoryError(f"a relay holds the rows of {len(rows)} origins")
        return original_merge(rows)

    monkeypatch.setattr(blocks, "_joined", merge_with_limit)
