"""Service, feed health, timetable and network analytics built on the core models."""
