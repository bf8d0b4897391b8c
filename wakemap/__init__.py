"""Vessel-traffic analytics on Spark: from ship position reports to labelled hexagon maps."""

from wakemap.settings import Region, Study, StudyWindow, Thresholds, VesselType

__all__ = ["Region", "Study", "StudyWindow", "Thresholds", "VesselType"]
