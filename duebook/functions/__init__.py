"""Column expressions. All run in the JVM and behave the same with ANSI mode on or off.

Expressions used by every job are written as SQL and take column names. Each then needs a single
Py4J call instead of one per operator, an overhead that dominates planning time for short jobs.
"""
