"""mixprep: marketing-mix fact-table preparation on Spark.

Turns raw prescriber-level and market-level activity feeds, a prescription
sell-out benchmark, a partial prescription funnel, two geography crosswalks and
two budget tables into two analysis-ready fact tables, ``touchpoint_facts``
and ``sell_out_own``, using only built-in Spark DataFrame expressions.
"""

from mixprep.settings import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
