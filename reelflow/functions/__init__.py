"""Column expressions shared by the jobs."""

from reelflow.functions import  text, timefmt, vectors

__all__ = [ "text", "timefmt", "vectors"]
