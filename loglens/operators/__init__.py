"""DataFrame-to-DataFrame operators: parsing (``records``), ``reports``, ``ordering``, ``text``,
``districts``, ``shipping``, ``sessions``, ``sketches``, ``graph`` and ``models``."""
