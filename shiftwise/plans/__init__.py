"""The named roster jobs. Each takes ``(spark, data_dir)`` plus keyword
parameters with defaults and returns a DataFrame; jobs that have an exact SQL
statement of their result keep it beside them as a ``*_SQL`` constant.

* ``analysis``   - analyst questions: totals, filters, joins, subqueries, bands, rankings.
* ``profiling``  - checks: keys, completeness, placeholders, ranges, relationships, formats.
* ``rules``      - the roster's row rules and table contracts, shared by checks and cleaners.
* ``checks``     - the check suite, the findings report and the fitness verdict.
* ``loading``    - rebuilds, gates and the staff / shift feed loads.
* ``feed``       - parsing and validation rules of raw shift export lines.
* ``cleaning``   - cleaners, identity merge and the full cleaning pipeline.
* ``audit``      - planted defects and the detection audit.
* ``pair_model`` - the duplicate-person pair model.
* ``payroll``    - staff records over time and monthly pay.
* ``sites``      - checks against the canonical site list and feed arrival lag.
"""
