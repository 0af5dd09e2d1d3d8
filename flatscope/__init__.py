"""flatscope: property-listing analytics on Spark.

Turns stored result pages of listing portals into one typed table of flat
offers (extracting cards from HTML, cleaning prices, areas, locations and
links, rejecting malformed, implausible and repeated rows) and produces the
daily market reports and market-history analyses from it.

Every step is a DataFrame -> DataFrame function; ``flatscope.jobs`` holds the
ready-made jobs that read the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package travel to the workers with their code, so that a
# job runs on a cluster whose workers do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
