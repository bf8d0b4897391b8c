import gc
import weakref

from wakemap.llm.batches import freeze_gc_once


def test_gc_freeze_only_applies_to_objects_alive_at_first_call():
    class Cycle:
        def __init__(self) -> None:
            self.itself = self

    try:
        freeze_gc_once()
        assert gc.get_freeze_count() > len(gc.get_objects())
        cycle = Cycle()
        cycle_ref = weakref.ref(cycle)
        freeze_gc_once()
        del cycle
        gc.collect()
        assert cycle_ref() is None
    finally:
        gc.unfreeze()
