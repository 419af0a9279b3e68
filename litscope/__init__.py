"""litscope: Spark-native analytics for collections of scholarly publications.

Landed search-result pages, API responses and paper records go in; cleaned
records, corpus statistics, term features, clusters, topics, classifier
reports and request-log dashboards come out.  Every operator is a plain
function over Spark ``Column`` or ``DataFrame`` objects, so Catalyst plans and
distributes the work.
"""

__version__ = "0.1.0"
