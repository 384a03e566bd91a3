"""Object-created event handling, shared by document parsing and feedback analysis."""
