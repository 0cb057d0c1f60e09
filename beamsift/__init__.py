"""Signal-versus-background classification of collision events on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models``
classifiers and model experiments, and ``sources`` readers and writers. ``plans`` and
``streaming`` combine these into jobs that persist their output, and ``queries`` runs them against
a directory of the standard tables.
"""

__version__ = "0.1.0"
