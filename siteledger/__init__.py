"""siteledger: Spark jobs over public environmental-compliance records.

The package loads registry extracts, works out which regulated sites belong to
which company, reconciles them with a company's own roster, and computes
compliance scorecards, industry comparisons, waste-shipment statistics and
call-record summaries.  Every job is a DataFrame transformation that handles
all companies at once.

Layout:

* ``functions``  -- Column-to-Column helpers (codes, dates, numbers, text).
* ``operators``  -- reusable DataFrame building blocks (rules, as-of joins,
  ranking, shares).
* ``sources``    -- readers and writers: tables, CSV shards, archives, rosters,
  JSON call records, catalogs and profiles.
* ``plans``      -- the reports, one function per report.
* ``streaming``  -- incremental upserts and running totals.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
