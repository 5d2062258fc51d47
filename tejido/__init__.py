"""tejido: batch analytics on Spark for three kinds of data work.

* Catalog: landed track-search pages become de-duplicated, popularity-sorted
  track lists per market and genre (``tejido.plans.catalog``).
* Fixed width: mainframe-style batch files are cut into columns from a layout
  sheet and cleaned (``tejido.plans.fixed_width``).
* Sales: questions over a customers / products / sales star
  (``tejido.plans.sales``).

Plans are ``DataFrame -> DataFrame`` functions built from Spark's built-in
expressions; ``tejido.jobs`` wires them to tables in a folder, and
``tejido.streaming`` keeps results current as new input lands.
"""

__version__ = "0.1.0"
