"""Jobs: operators wired to sources and sinks, one function per job."""
