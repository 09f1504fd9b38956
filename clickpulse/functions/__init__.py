"""Column-level building blocks: JSON typing, event-time parsing, tick
arithmetic and histogram quantiles. Every function returns a Spark
``Column`` built from built-in expressions, so it runs inside whole-stage
codegen on the executors."""
