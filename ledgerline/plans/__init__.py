"""Jobs: each public function reads the tables it needs and returns or writes results."""
