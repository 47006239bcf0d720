"""Jobs: each module has a ``run`` that takes input and output locations, and is a command."""
