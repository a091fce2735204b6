"""deskpulse: service-desk analytics on Spark.

Measures a support team's work from a helpdesk database's ticket, task and
history tables: time to first response, time to resolution and story-point
throughput, plus the building blocks (business-hours durations, observed
calendars, first-touch detection, outlier waivers) and operational jobs
(validated loads, report publishing, streaming maintenance of per-ticket
facts).
"""

from deskpulse.settings import Settings, STANDARD_SETTINGS

__all__ = ["Settings", "STANDARD_SETTINGS"]
