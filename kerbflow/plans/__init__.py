"""Planning for fetch requests and fleet relocation."""
