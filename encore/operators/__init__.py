"""DataFrame operators: star-schema builders, guards, sessions, sketches, graphs."""
