"""Structured Streaming jobs that keep pillar inputs current as files arrive."""

from carescore.streaming.cost_stream import cost_pillar_updates, current_cost_pillars, start_cost_pillar_stream

__all__ = ["cost_pillar_updates", "current_cost_pillars", "start_cost_pillar_stream"]
