SELECT * FROM pillar_collapse WHERE payergroupnumber = ''
