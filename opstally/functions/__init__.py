"""Column expressions shared by every job (all JVM-side built-ins)."""

from opstally.functions.exprs import *  # re-export
