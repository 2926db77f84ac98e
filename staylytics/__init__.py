"""Hospitality customer-data jobs expressed as Spark DataFrame plans.

Raw web tag hits, call-centre landing lines, booking feeds, conversion-API
responses, customer snapshots, code texts, advertising reports and review
feeds are turned into sessions, traffic reports, audiences, dictionaries and
request outboxes.  Every job is a composition of ``Column -> Column`` and
``DataFrame -> DataFrame`` functions, so Catalyst sees the whole plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming", "jobs"]
