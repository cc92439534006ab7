"""Fleet analyses implemented as DataFrame transformations, independent of storage paths.

Argument naming conventions:

- ``events`` and ``samples``: outputs of ``samples.filter_valid_events`` and ``samples.build_typed_samples``.
  A label's stored Signals table can also be passed as ``samples``, in which case each signal is read separately.
- ``trips``, ``stops`` and ``timeline``: outputs of the corresponding functions in ``reports``.
  Only the measures used by the analysis are required; the queries in ``plans`` show which.
- ``vehicles``, ``stations``, ``reports``, ``prices`` and ``bands``: tables defined in ``sources.tables``.

Most functions are lazy. Those that join samples to periods or reuse an intermediate result eagerly
materialize a small part of their work to shared scratch storage.
"""
