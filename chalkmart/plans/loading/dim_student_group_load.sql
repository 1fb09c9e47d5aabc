SELECT student_group_key, student_group, is_all_students FROM student_groups
